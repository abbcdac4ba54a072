"""Readers, schemas, conforming loaders and sinks for the store tables."""
