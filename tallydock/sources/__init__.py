"""Data sources and sinks: landing files, Parquet tables and the warehouse."""
