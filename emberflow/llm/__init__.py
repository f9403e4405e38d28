"""Operators that prepare and judge text corpora for training language models."""
