"""Scoring, segmentation and forecasting models trained on the loan book."""
