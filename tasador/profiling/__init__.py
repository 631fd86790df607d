"""Data profiling: column summaries, distributions, categories, correlations and data quality.

Statistics ignore null, NaN and infinite values. The number of scans is independent of the number of columns.
"""
