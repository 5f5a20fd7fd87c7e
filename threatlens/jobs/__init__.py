"""Batch jobs. Each takes its input and output locations and writes its own results."""
