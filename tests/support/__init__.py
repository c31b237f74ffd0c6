"""Test data builders and reference implementations used to validate the Spark code."""
