"""Corpus deduplication: repeated runs of lines, long repeated byte strings and near-duplicate documents."""
