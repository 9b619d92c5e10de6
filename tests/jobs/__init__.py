"""Tests for ``rowtide.jobs``."""
