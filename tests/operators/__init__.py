"""Tests for ``rowtide.operators``."""
