"""Training-data operators: mixing, deduplication, filtering, redaction, search and packing."""
