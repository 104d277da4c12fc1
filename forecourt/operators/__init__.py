"""Reusable DataFrame transformations: cleaning, decoding, and skew-tolerant joins and ordered operations."""
