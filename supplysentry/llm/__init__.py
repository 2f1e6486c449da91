"""Text-corpus operations for preparing training data: scoring, deduplication, mixing, encoding, search."""
