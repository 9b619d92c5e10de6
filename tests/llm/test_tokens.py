"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowtide.llm import tokens, workers


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(workers, "SLICE_BYTES", 500)
    monkeypatch.setattr(tokens, "CACHE_WORDS", 500)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *" " * 30,
        "'s",
        "'",
        "the",
        "à",
        "12",
        "!",
        "\U0001f600",
        "<|endoftext|>",
    ]
    fragments += [*"\n\n\n_@[`{Zz", "'ll", "'S", "<|end", "\u0301"]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=n % 25)) for n in range(3000)),
        None,
    ]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoded = tokens.Vocabulary(spark, path).encode([batch[:2], batch[2:]], end_id=7)
    reference_encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    actual = [np.frombuffer(ids, "<u4").tolist() for _, ids in encoded]
    assert actual == [[*encoding.ids, 7] for encoding in reference_encodings]
