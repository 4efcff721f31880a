"""Models trained on historical price and load data."""
