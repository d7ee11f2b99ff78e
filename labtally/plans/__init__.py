"""Read-only queries. Each takes a SparkSession and the source data directory and returns a DataFrame."""
