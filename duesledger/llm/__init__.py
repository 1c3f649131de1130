"""Preparation of training text: deduplication, filtering, scoring, packing and storage of tokens."""
