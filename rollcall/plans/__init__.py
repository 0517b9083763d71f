"""Batch jobs that read stored data, apply operators and write tables. They are safe to rerun after an interruption."""
