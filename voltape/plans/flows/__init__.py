"""Cross-border flows and the network of price areas."""
