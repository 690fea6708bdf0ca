"""Batch jobs that read, transform and publish data; each is safe to rerun after an interruption."""
