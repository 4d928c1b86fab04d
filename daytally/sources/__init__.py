"""Sources and sinks: Parquet warehouse tables, raw feed exports and JDBC."""
