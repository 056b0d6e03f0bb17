"""Constraint checks, profiling, audits and cleansing for the portfolio tables."""
