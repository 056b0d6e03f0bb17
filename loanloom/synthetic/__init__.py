"""Reproducible synthetic portfolios for test environments."""
