"""Scans and sinks: table folders, warehouse layers, JDBC sources and landing-file listings."""
