"""Preparation of text corpora for language-model training.

Each module holds one operator from DataFrame to DataFrame; ``queries`` binds
them to a folder of tables.
"""
