"""Utilities for running joins, aggregations and window functions on large or skewed data."""
