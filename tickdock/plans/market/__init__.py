"""Market data derived from the landed quotes."""
