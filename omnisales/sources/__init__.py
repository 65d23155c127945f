"""Sources and sinks: raw Parquet tables, CSV exports, the till feed and the catalog."""
