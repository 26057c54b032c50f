"""Compositions of operators into all-or-nothing jobs with dry runs and writes."""
