"""Tests that sliced timeline scans match a brute-force reference and slice sizes stay bounded."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowtide.operators.timeline import (
    Timeline,
    count_before,
    first_after,
    last_before,
    max_before,
)
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows


def brute_force_timeline(rows):
    for key, position, value in rows:
        key_entries = sorted((p, v) for k, p, v in rows if k == key and v is not None)
        earlier = [v for p, v in key_entries if p < position]
        later = [v for p, v in key_entries if p > position]
        neighbours = earlier[-1] if earlier else None, later[0] if later else None
        yield key, position, value, *neighbours, max(earlier, default=None), len(
            earlier
        )


@pytest.mark.parametrize("slice_rows", [1, 20, 1000])
def test_scans_match_brute_force(spark, slice_into, slice_rows):
    slice_into(slice_rows)
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 9 + ["", str(n)]), n, rng.choice([None, None, n % 7]))
        for n in rng.sample(range(-150, 150), 300)
    ]
    value_col = col("value")
    input_df = frame(spark, "key string, place int, value int", *rows)
    scanned = Timeline.of(input_df, ["key"], ["place"]).scan(
        previous=last_before(value_col),
        following=first_after(value_col),
        greatest=max_before(value_col),
        filled=count_before(value_col.isNotNull()),
    )
    assert (scanned.is_cut is None) == (slice_rows == 1000)
    assert collect_sorted_rows(scanned.rows) == sorted(
        brute_force_timeline(rows), key=repr
    )


def test_splits_hot_key_with_identical_timestamps(spark, slice_into):
    slice_into(1000)
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS ts", "id"
    )
    slice_sizes_df = (
        Timeline.of(skewed_df, ["key"], ["ts", "id"])
        .frame.groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3000
