"""Per-document models for language identification, quality scoring and credential detection."""
