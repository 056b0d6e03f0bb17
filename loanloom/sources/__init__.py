"""Data sources and sinks: table folders, CSV files, the catalog and scratch space."""
