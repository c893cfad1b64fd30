"""Operators that clean, filter, de-duplicate and encode text for training language models."""
