"""Sinks for landed data: Parquet tables, text files and external stores."""
