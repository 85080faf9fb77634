"""Sources and sinks: Parquet tables, CSV landing folders, CSV output folders."""
