"""Baseline features: simple averages of every history column, and the feature matrix that joins them."""
