"""Operators that turn crawled pages, texts and embeddings into a training corpus for language models.

Nothing else in the library depends on this package.
"""
