"""Exact and approximate nearest-neighbour search over embedding vectors."""
