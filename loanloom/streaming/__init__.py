"""Incremental table updates from incoming files and change logs."""
