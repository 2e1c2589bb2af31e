"""Sources and sinks: landing folders, the Parquet trip store, JDBC."""
