"""Preparation of text corpora for training: filtering, deduplication, packing and search."""
