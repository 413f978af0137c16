"""Operators for preparing language-model training data: filtering, deduplication, redaction, mixing and packing."""
