"""Stored tables, CSV batches and writes."""
