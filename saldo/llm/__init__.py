"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. It is the only part that runs Python on the
executors, always on Arrow batches.
"""
