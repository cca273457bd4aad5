"""Engineered features: one feature group per source, and the feature matrix that joins them."""
