"""Batch jobs that read from input paths, run the operators and reports, and write the results."""
