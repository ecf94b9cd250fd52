"""Preparing text corpora for language-model training: filtering, deduplication, tokenising, packing, archives, search."""
