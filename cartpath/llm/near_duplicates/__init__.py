"""Group near-duplicate documents with MinHash and an LSH forest."""
