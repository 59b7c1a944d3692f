"""Readers and writers for source tables, CSV datasets, databases, watchlists and persisted state."""
