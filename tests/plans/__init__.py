"""Tests for ``rowtide.plans``."""
