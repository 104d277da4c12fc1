"""Readers and writers for data lake files, stored tables, serving databases and message topics."""
