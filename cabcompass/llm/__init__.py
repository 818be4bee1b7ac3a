"""Text preprocessing for language model training: filtering, deduplication, formatting and packing.

Nothing else in the library depends on this package. Its README lists the operators.
"""
