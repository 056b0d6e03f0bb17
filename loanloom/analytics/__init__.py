"""Credit performance, cash flow, borrower and marketing analytics."""
