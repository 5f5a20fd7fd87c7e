"""Structured Streaming jobs that keep tables up to date as reports and bundles arrive.

The jobs use no watermarks, so late data is never dropped. Results are independent of micro-batch
boundaries, batch order and restarts.
"""
