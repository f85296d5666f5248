"""Text corpus preparation for language model training: scoring, deduplication, search and packing.

The operators take DataFrames and read only their documented columns, so extra input columns never
collide with internal ones. Nothing else in the library depends on this package.
"""
