"""Models trained on the feed. Each predictive model is evaluated on held-out data."""
