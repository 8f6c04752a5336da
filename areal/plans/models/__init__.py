"""Models trained on the serving tables."""
