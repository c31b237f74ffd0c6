"""Join documents on the Jaccard similarity of their word n-grams, using a MinHash LSH forest."""
