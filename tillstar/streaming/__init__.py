"""Structured Streaming jobs over the daily sales feed."""
