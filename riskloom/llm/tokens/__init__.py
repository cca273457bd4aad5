"""Tokenization and packing of token ids into training sequences."""
