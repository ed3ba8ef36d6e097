"""Operators that clean, de-duplicate, score and mix text for training language models."""
