"""Numeric, text and time column expressions that use only built-in Spark functions."""
