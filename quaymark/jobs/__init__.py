"""Batch jobs that write tables. Each job commits its tables atomically and is safe to rerun after an interruption."""
