"""Read raw tables, JSON responses and CSV files, and publish results atomically."""
