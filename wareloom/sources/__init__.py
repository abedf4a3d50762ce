"""Readers for typed tables, text files, delimited lines and schemaless records."""
