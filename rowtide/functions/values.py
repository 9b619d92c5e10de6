"""Convert between the text of JSON values and typed columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StructType,
)

from rowtide.functions.names import quoted

# How a text must look to be read as each kind of type.
_LITERAL_PATTERNS = {
    BooleanType: "true|false",
    IntegralType: "-?[0-9]+",
    FractionalType: r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?",
}


def strict_cast(text: str, data_type: DataType) -> Column:
    """Read a text column, such as "ts" or "data.price", as ``data_type``; null if it does not fit.

    Stricter than a cast: " 7", "+7" and "7.0" are no integers and "yes" is no boolean.
    """
    return expr(_strict_cast_sql(text, data_type))


def parse_long(text: str) -> Column:
    """Read a text column as a 64-bit integer."""
    return strict_cast(text, LongType())


def parse_boolean(text: str) -> Column:
    """Read a text column as a boolean."""
    return strict_cast(text, BooleanType())


def parse_columns(payload: str, schema: StructType) -> list[Column]:
    """One typed column per field of ``schema``, from a column that is a map or struct of texts."""
    fields = {quoted(field.name): field.dataType for field in schema}
    return [
        expr(f"{_strict_cast_sql(f'{payload}.{name}', data_type)} AS {name}")
        for name, data_type in fields.items()
    ]


def format_value(value: Column, data_type: DataType) -> Column:
    """A typed value as a change envelope spells it; decimals have no trailing zeros."""
    text = value.try_cast("string")
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return regexp_replace(text, r"\.?0+\z", "")
    return text


def _strict_cast_sql(text: str, data_type: DataType) -> str:
    value = f"try_cast({text} AS {data_type.simpleString()})"
    for kind, spelling in _LITERAL_PATTERNS.items():
        if isinstance(data_type, kind):
            return rf"if({text} RLIKE r'\A(?:{spelling})\z', {value}, NULL)"
    return value
