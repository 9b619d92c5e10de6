"""Names derived from data cannot cause path traversal or SQL injection."""

import re

from rowtide.functions.names import literal, quoted, to_storage_name
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows

# Synthetic adversarial names.
NAMES = [
    "Brand",
    "brand",
    "brand\n",
    "../brand",
    "",
    "_x",
    "é",
    "a" * 300,
    "`;'\\${env:HOME}",
]


def test_storage_names_are_sanitized_and_unique(spark):
    storage_names = dict(
        collect_sorted_rows(
            frame(spark, "name string", *zip(NAMES)), "name", to_storage_name("name")
        )
    )
    assert storage_names["brand"] == "brand"
    assert len(set(storage_names.values())) == len(NAMES)
    assert all(re.fullmatch("[a-z0-9_]{1,64}", name) for name in storage_names.values())


def test_literals_and_identifiers_round_trip(spark):
    result_df = spark.sql(
        f"SELECT array({', '.join(map(literal, NAMES))}) AS {quoted('a`. b')}"
    )
    assert result_df.first().asDict() == {"a`. b": NAMES}
