"""Models trained on historical data, each stored with its holdout metrics and a naive baseline for comparison."""
