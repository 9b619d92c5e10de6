"""Tests for ``rowtide.sources``."""
