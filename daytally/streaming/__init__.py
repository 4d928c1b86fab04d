"""Streaming versions of the feed cleaning and of the daily running total."""
