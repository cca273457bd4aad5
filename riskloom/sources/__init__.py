"""Reading source tables and writing results to any Spark-supported file system."""
