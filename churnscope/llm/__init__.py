"""Preparing text corpora for language-model training: scoring, cleaning, deduplicating, packing and sharding documents."""
