"""Approximate operators for queries that are too expensive to compute exactly on large graphs."""
