"""Parquet storage that prevents partial or duplicate writes from retried or interrupted jobs."""
