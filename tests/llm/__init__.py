"""Tests for the corpus operators. All documents, pages and labels are synthetic."""
