"""Tests for ``rowtide.functions``."""
