"""Standalone feature preparation steps: cleaning, row-wise statistics and categorical encoding."""
