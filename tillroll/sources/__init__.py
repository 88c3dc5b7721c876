"""Sources and sinks: CSV staging, messages, JDBC, Parquet tables and the committed-load store."""
