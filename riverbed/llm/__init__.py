"""Operators for building training corpora from large text, page and vector tables."""
