"""Batch jobs that write tables. All jobs are idempotent and safe to rerun, even after an interrupted run."""
