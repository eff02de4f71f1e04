"""Structured Streaming jobs that share business logic with the batch plans and resume after a restart."""
