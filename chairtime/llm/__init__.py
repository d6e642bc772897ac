"""Operators that prepare text, conversations and vectors as training data for language models."""
