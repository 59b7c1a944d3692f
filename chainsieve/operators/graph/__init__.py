"""Algorithms on the transaction graph."""
