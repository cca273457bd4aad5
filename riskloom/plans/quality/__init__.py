"""Source data quality reports and feature selection."""
