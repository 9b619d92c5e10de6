"""Tests for ``rowtide.llm``."""
