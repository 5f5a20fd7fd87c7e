"""Readers and writers for input tables, the report store, the threat graph and JSON files."""
