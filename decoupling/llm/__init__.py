"""Operators that turn a document corpus into training data: counting, filtering, de-duplicating, packing."""
