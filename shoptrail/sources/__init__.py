"""Data sources and sinks: Parquet folders, the catalog, JDBC and message topics."""
