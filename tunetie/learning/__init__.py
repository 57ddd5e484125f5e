"""Thresholds, match models and blocking rules learned from the data."""
