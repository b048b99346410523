"""Fixtures of the corpus tests."""

from corpora import corpus

__all__ = ["corpus"]
