"""Training data preparation for language models: filtering, deduplication, mixing, tokenization.

Nothing else in the library depends on this package.
"""
