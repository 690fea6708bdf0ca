"""Warehouse models: staging, candle-to-candle returns, the three marts and their reports."""
