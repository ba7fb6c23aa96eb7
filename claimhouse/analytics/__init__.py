"""Exact analytics for revenue, payers, hospitals, patients and individual claims."""
