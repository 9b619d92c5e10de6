"""Tests for ``rowtide.streaming``."""
