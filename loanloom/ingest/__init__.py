"""Ingest delivered files and change logs into tables, and export tables to files."""
