"""Operators that prepare web text and conversations for training language models."""
