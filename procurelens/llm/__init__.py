"""Training-data operators: filtering, deduplication, mixing, scoring and sharding of texts."""
