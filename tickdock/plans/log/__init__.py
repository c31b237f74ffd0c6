"""Reports on the log and its consumers."""
