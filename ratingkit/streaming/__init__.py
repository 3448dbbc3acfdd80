"""Structured Streaming jobs over the review log."""
