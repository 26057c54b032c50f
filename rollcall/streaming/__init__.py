"""Continuous versions of the import and validation jobs."""
