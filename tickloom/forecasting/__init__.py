"""Closing price models: feature preparation, training and inference."""
