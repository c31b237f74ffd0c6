"""Writer and splittable reader for WARC files (ISO 28500) with one gzip member per record."""
