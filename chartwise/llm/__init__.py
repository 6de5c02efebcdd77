"""Operators that prepare web-scale text collections for training language models."""
