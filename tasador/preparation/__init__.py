"""Pipeline steps for data cleaning, feature engineering and preprocessing of listings.

Unless documented otherwise, steps skip columns that are absent from the input and treat NaN and infinity as missing.
"""
