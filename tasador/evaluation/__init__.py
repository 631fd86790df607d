"""Model evaluation and comparison on DataFrames with ``model`` and log-scale ``label`` and ``prediction`` columns."""
