"""Cross-validation folds and ranking metrics for external scores and individual features, without training a model."""
