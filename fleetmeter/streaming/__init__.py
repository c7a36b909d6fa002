"""Structured Streaming jobs. Each ``start_*`` function resumes from its checkpoint and returns the running query."""
