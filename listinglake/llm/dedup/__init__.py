"""Near-duplicate detection with a MinHash LSH forest."""
