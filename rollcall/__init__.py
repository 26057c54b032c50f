"""Bulk load and record merge for a workout community's tables, on Spark.

Validated CSV batches become linked parent and child rows with stable ids;
user batches are upserted by email; duplicate users, event types and
organisations are merged into survivors; audits report what is left
inconsistent. Every operator is a function from DataFrames to DataFrames.
"""
