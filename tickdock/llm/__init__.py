"""Prepare a text corpus for LLM training: quality scoring, deduplication, cleaning and packing."""

from tickdock.functions.workers import pickle_module_by_value

pickle_module_by_value(__name__)
