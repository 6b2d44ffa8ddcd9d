"""Table definitions, readers and writers for Parquet directories, text files, databases and published layers."""
