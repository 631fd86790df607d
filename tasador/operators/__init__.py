"""Generic distributed operators, independent of the listings domain. All are designed to handle skewed keys."""
