"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and sharding.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. ``jobs`` applies
each operator to the tables in a data directory. Nothing else in the library depends on this package.
"""
