"""Models trained on the order history, each evaluated on held-out data."""
