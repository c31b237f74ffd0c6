"""Models trained on quotes and feed traffic."""
