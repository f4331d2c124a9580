"""Sources and sinks: raw feed readers, typed readers, Parquet writers, catalog."""
