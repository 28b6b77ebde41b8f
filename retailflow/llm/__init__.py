"""Text corpus preparation for model training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package.
"""
