"""Operators that prepare text, web pages and vectors for training language models."""
