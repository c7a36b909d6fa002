"""Output tables, stored as plain Parquet directories. Writes are safe to retry after a failure."""
