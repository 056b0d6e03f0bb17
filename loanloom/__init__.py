"""Spark jobs to load, validate, migrate and analyse a consumer lender's loan book."""

__version__ = "0.1.0"
