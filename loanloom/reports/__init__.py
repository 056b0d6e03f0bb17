"""Customer and delinquency reports and their supporting tables."""
