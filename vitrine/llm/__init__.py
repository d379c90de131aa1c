"""Operators that turn a table of texts into training data for language models."""
