"""Readers and writers for files, databases, catalog tables and persisted state."""
