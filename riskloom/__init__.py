"""Credit-risk feature engineering, cross-validation and scoring on Apache Spark."""

__version__ = "0.1.0"
