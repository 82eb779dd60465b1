"""Schemas, readers and writers for the library's input and published tables."""
