"""Structured Streaming jobs that resume from a checkpoint and tolerate replayed batches."""
