"""Models trained on the graph. Results are deterministic for a given input."""
