"""Epoch arithmetic that does not depend on the session's time zone and cannot overflow."""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    try_subtract,
    unix_micros,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
# The first epoch second of the year 10000; later timestamps are treated as clock errors.
MAX_EPOCH_SECONDS_EXCLUSIVE = 253402300800

_EPOCH = datetime(1970, 1, 1)


def epoch_of(moment: date) -> int:
    """Convert a UTC date or datetime to epoch seconds."""
    return calendar.timegm(moment.timetuple())


def timestamp_literal(moment: datetime) -> Column:
    """Convert a UTC datetime to a ``timestamp_ntz`` literal."""
    return expr(f"timestamp_ntz '{moment.isoformat()}'")


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    quotient, remainder = _truncated_divmod(value, divisor)
    return quotient - (remainder < 0).cast("long")


def ceil_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    quotient, remainder = _truncated_divmod(value, divisor)
    return quotient + (remainder > 0).cast("long")


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return try_subtract(value, pmod(value, lit(step)))


def epoch_millis(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch milliseconds, rounding down."""
    return _to_epoch_units(timestamp, 1_000)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, rounding down."""
    return _to_epoch_units(timestamp, 1_000_000)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add whole seconds to a ``timestamp_ntz``."""
    return timestamp + expr(f"interval {seconds} seconds")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + expr("interval 1 second") * seconds


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_EPOCH) + expr("interval 1 microsecond") * unix_micros(
        timestamp
    )


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, returning null outside the years 1970 to 9999."""
    days, _ = _truncated_divmod(seconds, SECONDS_PER_DAY)
    return when(is_valid_epoch(seconds), date_from_unix_date(days.cast("int")))


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1970 to 9999."""
    return (seconds >= 0) & (seconds < MAX_EPOCH_SECONDS_EXCLUSIVE)


def _to_epoch_units(timestamp: Column | str, micros_per_unit: int) -> Column:
    elapsed = try_subtract(timestamp, timestamp_literal(_EPOCH))
    micros = call_function("div", elapsed, expr("interval 1 microsecond"))
    units, _ = _truncated_divmod(floor_to(micros, micros_per_unit), micros_per_unit)
    return units


def _truncated_divmod(value: Column | str, divisor: int) -> tuple[Column, Column]:
    """Return the quotient, truncated towards zero, and the remainder."""
    divisor_col = lit(divisor)
    return call_function("div", value, divisor_col), call_function(
        "mod", value, divisor_col
    )
