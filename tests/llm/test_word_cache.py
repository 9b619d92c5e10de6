"""Tests that the word cache stays within capacity and returns the correct token IDs per word."""

import pyarrow as pa

from rowtide.llm.word_cache import WordCache


def to_binary_array(words):
    return pa.array([word.encode() for word in words], pa.large_binary())


def add_to_cache(cache, *words):
    cache.add(
        to_binary_array(words),
        to_binary_array(["sliced off", *map(str.upper, words)])[1:],
    )


def lookup_cached_words(cache, *words):
    hit_indices, ids = cache.find(to_binary_array(words))
    return {words[i]: value.decode() for i, value in zip(hit_indices, ids.to_pylist())}


def test_full_cache_evicts_newest_half():
    cache = WordCache(4)
    assert lookup_cached_words(cache, "a") == {}
    add_to_cache(cache, "a", "bb", "ccc", "d")
    assert lookup_cached_words(cache, "d", "x", "bb") == {"d": "D", "bb": "BB"}
    add_to_cache(cache, "ee")
    assert lookup_cached_words(cache, "ee", "d", "ccc", "bb", "a") == {
        "a": "A",
        "bb": "BB",
        "ee": "EE",
    }


def test_oversized_inserts_do_not_evict_entries():
    cache = WordCache(4)
    add_to_cache(cache, "a", "b")
    add_to_cache(cache, "long" * 100)
    add_to_cache(cache, *"vwxyz")
    add_to_cache(cache)
    assert lookup_cached_words(cache, "a", "b", "long" * 100, *"vwxyz") == {
        "a": "A",
        "b": "B",
    }
