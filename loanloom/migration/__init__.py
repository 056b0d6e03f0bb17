"""Migrate tables to a new warehouse and reconcile them against the source."""
