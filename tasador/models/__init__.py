"""Training, tuning, storing and scoring price models."""
