"""Sinks for delimited files, partitioned tables, atomically published releases and upserts."""
