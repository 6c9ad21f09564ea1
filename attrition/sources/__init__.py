"""Sources and sinks: Parquet tables, CSV files, extract delivery folders."""
