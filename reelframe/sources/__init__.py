"""Reading, loading and merging the catalogue tables."""
