"""Batch jobs that maintain the stored tables, and the serving queries that read them."""
