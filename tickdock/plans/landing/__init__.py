"""Listeners that ingest the log into keyed, wide-column and document tables and text files."""
