"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators load whole documents, so
per-task memory is proportional to the longest document, plus a fixed overhead.
"""
