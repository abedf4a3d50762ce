"""Ingestion of delimited files into typed, validated tables."""
