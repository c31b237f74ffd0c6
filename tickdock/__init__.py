"""Tickdock uses Spark to ingest a market quote feed into queryable tables and maintain them."""

__version__ = "0.1.0"
