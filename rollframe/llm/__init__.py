"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents: scoring quality,
finding exact and near copies, removing repeated passages, filtering by
address lists, telling languages apart, keeping benchmark texts out, mixing
sources and dealing documents to shards.
"""
