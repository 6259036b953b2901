"""Validate, enrich and report on quarterly health-programme submissions with Spark."""

__version__ = "0.1.0"
