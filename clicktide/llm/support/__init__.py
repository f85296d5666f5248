"""Shared corpus operator utilities: Arrow tasks, scratch tables, word hashing and tokenization."""
