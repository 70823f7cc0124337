"""Preparation of language-model training text: cleaning, deduplication, tokens, packing."""
