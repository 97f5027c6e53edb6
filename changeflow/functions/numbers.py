"""Arithmetic and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    conv,
    lit,
    lpad,
    unbase64,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Standard, padded base64 of at most eight bytes.
_SHORT_BASE64_PATTERN = (
    r"^(?=.)([A-Za-z0-9+/]{4}){0,2}([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(value))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a numeric string, returning null if it is invalid.

    A plain cast is too lenient for message fields: it accepts ``NaN`` and ``12d`` as doubles.
    """
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _NUMBER_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_base64_decimal(text: Column, data_type: DecimalType) -> Column:
    """Decode a decimal from its base64-encoded, big-endian, two's-complement unscaled value.

    Return null if the input is not valid base64, exceeds eight bytes when decoded, or overflows
    ``data_type``.
    """
    hex_digits = F.hex(unbase64(when(text.rlike(_SHORT_BASE64_PATTERN), text)))
    sign_extension = when(hex_digits >= "8", "F").otherwise("0")
    unscaled = conv(lpad(hex_digits, 16, sign_extension), 16, -10).cast("decimal(19,0)")
    return (unscaled / 10**data_type.scale).try_cast(data_type)
