"""Readers and writers for source tables, landed files, map layers and stored results."""
