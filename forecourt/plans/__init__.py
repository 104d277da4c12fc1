"""Predefined queries over a data folder, each a function ``(spark, folder) -> DataFrame``.

The folder contains the raw tables as ``<name>.parquet`` (see ``dataset.Dataset``). Queries run the same operators and
jobs as a deployment, with default settings. Jobs write to a new location in the shared scratch folder, and streaming
jobs process the stored messages and then stop.
"""
