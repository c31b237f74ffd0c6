"""Job definitions, grouped by domain."""
