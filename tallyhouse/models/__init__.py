"""Models fitted with Spark ML on patient lists and submitted values."""
