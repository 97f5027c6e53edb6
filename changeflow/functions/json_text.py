"""Strict JSON parsing with ``from_json``.

This module works around two ``from_json`` behaviors that would let corrupt records through.
First, it stops after the first value and ignores trailing content. The input is therefore wrapped
in an array and followed by a random sentinel that producers cannot forge. The sentinel is the
second element only if the input is exactly one complete value. Second, a quoted number fails to
parse as a numeric field, so leaf values are read as strings and cast individually.
"""

import json
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    explode_outer,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    substr,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changeflow.functions.numbers import parse_number
from changeflow.functions.times import parse_instant

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}
_SENTINEL = f"_{secrets.token_hex(8)}"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(data.cast("string"))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Catalyst inlines a plain projection into every filter pushed down through it. Producing the
    column with a generator blocks that predicate pushdown.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same field names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def cast_leaf(text: Column, data_type: DataType) -> Column:
    """Cast a leaf value from string to ``data_type``, returning null if it is invalid."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, NumericType):
        return parse_number(text, data_type)
    if isinstance(data_type, TimestampType):
        return parse_instant(text)
    return text.try_cast(data_type)


def cast_fields(record: Column, schema: StructType) -> list[Column]:
    """Cast a struct's string fields to ``schema``. An invalid value nulls only its own field."""
    return [
        cast_leaf(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value."""
    return isnotnull(_parse_strict(text, StringType()))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a single JSON object, or return null. Fields that do not match the schema are null."""
    # Strict parsing also fails on a schema mismatch. Only those rows are reparsed permissively.
    fallback = when(
        _starts_with_object(text) & is_json(text),
        from_json(text, schema, _STRICT_JSON_OPTIONS),
    )
    return coalesce(get(_parse_strict(text, schema), 0), fallback)


def parse_objects(text: Column, schema: StructType) -> Column:
    """Parse a flat JSON object, or an array of them, into an array. Return null for other input."""
    array_json = when(
        _starts_with_object(text), concat(lit("["), text, lit("]"))
    ).otherwise(text)

    def validate_objects(values: Column) -> Column:
        is_single_value = (array_size(values) == 1) | ~_starts_with_object(text)
        return when(is_single_value & forall(values, isnotnull), values)

    return _evaluate_once(
        get(_parse_strict(array_json, ArrayType(schema)), 0), validate_objects
    )


def mark_strings(text: Column) -> Column:
    """Prefix string field values with a space to distinguish them from other JSON types.

    Values parsed as strings lose their quotes, so ``"7"`` and ``7`` would be indistinguishable.
    A quote after a colon either opens a field value or closes a string, in which case the added
    space is insignificant whitespace.
    """
    return regexp_replace(text, r':[ \t\r\n]*+"', "$0 ")


def unmark_string(leaf: Column) -> Column:
    """Remove the prefix added by ``mark_strings`` to restore the original string."""
    return substr(leaf, lit(2))


def json_type(leaf: Column) -> Column:
    """Infer the JSON type of a leaf value parsed as a string from ``mark_strings`` output."""
    return (
        when(leaf.isNull(), "null")
        .when(leaf.startswith(" "), "string")
        .when(leaf.startswith("{"), "object")
        .when(leaf.startswith("["), "array")
        .when(leaf.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Return an array whose first element is the parsed value, or null on any parse error."""
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(data_type)).add("_fault", StringType())
    )
    sentinel, path = _build_sentinel(data_type)

    def validate_parsed(parsed: Column) -> Column:
        values = node = parsed[_SENTINEL]
        for step in (1, *path):
            node = get(node, step) if isinstance(step, int) else node[step]
        return when((node == _SENTINEL) & isnull(parsed["_fault"]), values)

    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f",{json.dumps(sentinel)}]}}")
    )
    return _evaluate_once(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), validate_parsed
    )


def _build_sentinel(data_type: DataType) -> tuple[object, tuple[str | int, ...]]:
    """Return a ``data_type`` value with the sentinel in its first leaf, and that leaf's path."""
    if isinstance(data_type, StringType):
        return _SENTINEL, ()
    if isinstance(data_type, ArrayType):
        inner, path = _build_sentinel(data_type.elementType)
        return [inner], (0, *path)
    is_struct = isinstance(data_type, StructType)
    first_field = data_type[0] if is_struct else StructField("key", data_type.valueType)
    inner, path = _build_sentinel(first_field.dataType)
    return {first_field.name: inner}, (first_field.name, *path)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def _starts_with_object(text: Column) -> Column:
    return text.rlike(r"^[ \t\r\n]*\{")
