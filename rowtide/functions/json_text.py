"""Parse JSON objects once into string fields without precision loss, and write compact JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    create_map,
    from_json,
    get,
    lit,
    map_concat,
    map_filter,
    to_json,
    try_validate_utf8,
    try_variant_get,
)
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowtide.functions.names import quoted
from rowtide.functions.payloads import with_pushdown_barrier

# Schemas for a nested object: all fields as strings, all fields with their JSON types, or no
# fields, which still detects whether the object is present. See also ``string_schema``.
STRING_MAP = MapType(StringType(), StringType())
VARIANT_MAP = MapType(StringType(), VariantType())
EMPTY_SCHEMA = StructType()

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}

# ``from_json`` parses decimals as doubles, so 12345678.25 becomes 1.234567825E7, and it escapes
# emoji inside nested values. These patterns match the few inputs that can be affected: those with
# a very large, small or long decimal that ends like an unquoted number, or a non-BMP character.
_LOSSY_DECIMAL_PATTERN = r"\.(?:(?<=\d{8}\.)|(?<=0\.)000|\d{8})\d++(?![^,}\]\s])"
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]|\\u[dD]"


def string_schema(*names: str) -> StructType:
    """Build a schema that reads only the named fields as strings; cheaper than ``STRING_MAP``."""
    return StructType([StructField(name, StringType()) for name in names])


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def to_compact_json(value: Column | str) -> Column:
    """Serialize a struct or map as JSON without whitespace, including null fields."""
    return to_json(value, _WRITE_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether a non-blank string is a single JSON object."""
    return from_json(text, string_schema(_CORRUPT_RECORD_COLUMN), _READ_OPTIONS)[
        _CORRUPT_RECORD_COLUMN
    ].isNull()


def get_variant_fields(value: Column | str, path: str = "$") -> Column:
    """Extract the object at ``path`` in a variant as a map, preserving each field's JSON type."""
    return try_variant_get(value, path, VARIANT_MAP.simpleString())


def set_variant_fields(value: Column | str, **replacements: Column) -> Column:
    """Add or overwrite the given fields in a map of variants."""
    unchanged_fields = map_filter(value, lambda key, _: ~key.isin(*replacements))
    map_args = [
        arg for key, variant in replacements.items() for arg in (lit(key), variant)
    ]
    return map_concat(unchanged_fields, create_map(*map_args))


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    input_col: str,
    payload: StructType,
    header: StructType = EMPTY_SCHEMA,
) -> DataFrame:
    """Parse the JSON in ``input_col`` into the struct ``output_col``, which is null if malformed.

    A value is malformed unless it is valid UTF-8 and a single JSON object in which every field
    declared as an object is an object, null or absent. Fields in ``payload`` keep their exact text.
    Fields in ``header`` are identifiers and integers, so they need no lossless reparse.
    """
    json_sql = f"string({input_col})"
    schema = StructType([*header, *payload, *string_schema(_CORRUPT_RECORD_COLUMN)])
    parsed = from_json(F.expr(f"try_validate_utf8({json_sql})"), schema, _READ_OPTIONS)
    reparse_schema = StructType(
        [
            field
            for field in payload
            if field.dataType not in (EMPTY_SCHEMA, VARIANT_MAP)
        ]
    )
    if reparse_schema.fields:
        reparse_lambda = F.expr(
            f"rough -> {_lossless_reparse_sql('rough', json_sql, schema, reparse_schema)}"
        )
        parsed = get(call_function("transform", array(parsed), reparse_lambda), 0)
    parsed_df = df.withColumn(output_col, with_pushdown_barrier(parsed))
    return parsed_df.withColumn(
        output_col,
        F.expr(
            f"if({output_col}.{_CORRUPT_RECORD_COLUMN} IS NULL, {output_col}, NULL)"
        ),
    )


def _lossless_reparse_sql(
    lossy_sql: str, json_sql: str, schema: StructType, reparse_schema: StructType
) -> str:
    """Build SQL that reparses the ``reparse_schema`` fields if ``from_json`` may have altered them.

    Reparsing uses the variant parser, which is lossless but twice as slow.
    """
    exact_sql = (
        f"try_cast(try_parse_json({json_sql}) AS struct<{reparse_schema.toDDL()}>)"
    )
    restored_sql = _restore_struct_sql(lossy_sql, "exact", schema, reparse_schema)
    needs_reparse = _needs_reparse_sql(json_sql)
    if field_exprs := _string_fields_sql(lossy_sql, reparse_schema):
        # A few fields are faster to scan than the full JSON and rarely contain a dot or backslash.
        needs_reparse = rf"concat_ws('', {', '.join(field_exprs)}) RLIKE r'[.\\]' AND ({needs_reparse})"
    return f"if({needs_reparse}, transform(array({exact_sql}), exact -> {restored_sql})[0], {lossy_sql})"


def _needs_reparse_sql(json_sql: str) -> str:
    """Build a SQL predicate for JSON at risk of lossy parsing. ASCII skips the costlier regex."""
    has_non_ascii = (
        rf"length({json_sql}) < octet_length({json_sql}) OR contains({json_sql}, r'\u')"
    )
    return (
        f"{json_sql} RLIKE r'{_LOSSY_DECIMAL_PATTERN}'"
        f" OR (({has_non_ascii}) AND {json_sql} RLIKE r'{_NON_BMP_PATTERN}')"
    )


def _string_fields_sql(value_sql: str, data_type: DataType) -> list[str] | None:
    """Return SQL for each string field, or None if the value contains a map (keys are unknown)."""
    if data_type == STRING_MAP:
        return None
    if not isinstance(data_type, StructType):
        return [value_sql]
    nested_exprs = [
        _string_fields_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
        for field in data_type
    ]
    return (
        None
        if None in nested_exprs
        else [expr for exprs in nested_exprs for expr in exprs]
    )


def _restore_value_sql(lossy_sql: str, exact_sql: str, data_type: DataType) -> str:
    """Build SQL that restores only a value's altered strings, so that equal values stay equal."""
    if data_type == STRING_MAP:
        value_sql = _restore_value_sql("text", f"{exact_sql}[name]", StringType())
        return f"transform_values({lossy_sql}, (name, text) -> {value_sql})"
    if isinstance(data_type, StructType):
        return _restore_struct_sql(lossy_sql, exact_sql, data_type, data_type)
    return f"if({exact_sql} RLIKE r'{_LOSSY_DECIMAL_PATTERN}|{_NON_BMP_PATTERN}', {exact_sql}, {lossy_sql})"


def _restore_struct_sql(
    lossy_sql: str, exact_sql: str, schema: StructType, reparse_schema: StructType
) -> str:
    field_exprs = []
    for field in schema:
        name = quoted(field.name)
        value_sql = f"{lossy_sql}.{name}"
        if field.name in reparse_schema.names:
            value_sql = _restore_value_sql(
                value_sql, f"{exact_sql}.{name}", field.dataType
            )
        field_exprs.append(f"{value_sql} AS {name}")
    return f"if({lossy_sql} IS NULL, NULL, struct({', '.join(field_exprs)}))"
