"""Training-data preparation: deduplication, filtering, scoring, sharding and packing of text."""
