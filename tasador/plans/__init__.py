"""End-to-end jobs. Each takes DataFrames or paths as input and writes only to new directories under its output path."""
