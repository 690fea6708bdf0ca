"""Data quality checks, freshness checks and row-level audits."""
