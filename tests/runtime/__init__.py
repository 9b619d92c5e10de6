"""Tests for ``rowtide.runtime``."""
