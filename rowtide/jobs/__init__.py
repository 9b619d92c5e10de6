"""Batch jobs that write their outputs under a path, then read them back and return them."""
