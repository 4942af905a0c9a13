"""Reading and writing Parquet directories and catalog tables at any Hadoop-compatible URI."""
