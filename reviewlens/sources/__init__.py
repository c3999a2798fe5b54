"""Sources and sinks: Parquet tables, dump text files and JSON lines."""
