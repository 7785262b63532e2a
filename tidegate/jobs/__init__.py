"""Batch jobs that maintain stored tables. Each takes its paths as arguments and is safe to rerun."""
