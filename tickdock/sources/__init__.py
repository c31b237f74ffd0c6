"""Readers for the log, the recorded feed, text archives and other datasets."""
