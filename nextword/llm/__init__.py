"""Preparation of training text and embeddings: deduplication, filtering, tokenising, packing, archives.

Every operator takes and returns DataFrames and works partition by partition; what it saves goes to a
folder on storage that all executors share.
"""
