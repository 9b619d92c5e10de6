"""Shared fixtures for the ``rowtide.llm`` tests."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from tokenizers import Tokenizer

from rowtide.llm.plans import tokenizer_file
from tests.llm.corpus import get_physical_plan


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write made during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
