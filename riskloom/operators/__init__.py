"""Domain-independent DataFrame transformations.

They treat NULL as the only missing value; apply ``cleaning.replace_nans_with_null`` first if a table may contain
NaN. Column names that start with an underscore are reserved for intermediate results.
"""
