"""Reports and batch jobs. Each takes a SparkSession and directories, and returns a DataFrame."""
