"""Catalog jobs that read and write delimited files."""
