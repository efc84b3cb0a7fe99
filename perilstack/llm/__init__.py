"""Operators for preparing language-model training data: packing, deduplication, scoring, mixing."""
