"""Strings are cast strictly, and invalid input yields null instead of an error."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DecimalType, LongType

from rowtide.functions.values import format_value, strict_cast
from tests.support.builders import frame

MONEY_TYPE = DecimalType(12, 2)


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            LongType(),
            {"007": 7, "-1": -1},
            [" 7", "7\n", "+7", "7.0", "", "٧", str(2**63), None],
        ),
        (
            BooleanType(),
            {"true": True, "false": False},
            ["TRUE", "yes", "1", "true false"],
        ),
        (
            MONEY_TYPE,
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["1" * 11, "NaN", "1,5"],
        ),
    ],
)
def test_strict_cast_parses_only_valid_strings(spark, data_type, fitting, unfit):
    expected = fitting | dict.fromkeys(unfit)
    input_df = frame(spark, "text string", *zip(expected))
    assert (
        dict(input_df.select("text", strict_cast("text", data_type)).collect())
        == expected
    )


def test_decimals_are_formatted_without_trailing_zeros(spark):
    expected = ["100", "12.5", "0", "-0.05"]
    prices_df = frame(spark, "price decimal(12,2)", *zip(map(Decimal, expected)))
    assert prices_df.select(format_value(col("price"), MONEY_TYPE)).collect() == list(
        zip(expected)
    )
