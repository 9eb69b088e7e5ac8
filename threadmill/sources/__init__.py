"""Data sources and sinks: exports, CSV files, the forum database and JDBC."""
