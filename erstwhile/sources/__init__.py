"""Sources and sinks: declared input tables, Parquet datasets and atomic publishing."""
