"""Batch and streaming analytics for dealer listings and classified car ads, built on PySpark."""
