"""Batch jobs that write data: publishing, loading, refreshing and serving the marts."""
