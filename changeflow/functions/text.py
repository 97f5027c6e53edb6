"""String normalization and comparison."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    translate,
    trim,
    when,
)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def folded(text: Column) -> Column:
    """Trim and lowercase a string for matching, returning null if the result is empty."""
    return lower(null_if_empty(trim(text)))


def normalize_nfc(text: Column) -> Column:
    """Normalize a string to Unicode NFC so accented letters have a canonical representation.

    Spark has no built-in for this, so apply this UDF to distinct values rather than to every row.
    """
    return pandas_udf(lambda series: series.str.normalize("NFC"), "string")(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of spaces, tabs and non-breaking spaces into a single space, then trim."""
    return trim(regexp_replace(text, r"[ \t\u00a0]+", " "))


def digits_only(text: Column) -> Column:
    """Keep only ASCII digits, returning null if there are none."""
    return null_if_empty(regexp_replace(text, "[^0-9]+", ""))


def as_code(text: Column) -> Column:
    """Trim spaces and tabs and uppercase ASCII letters, leaving other letters unchanged."""
    trimmed = btrim(text, lit(" \t"))
    return translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)


def differing_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return comma-separated names of fields that differ between two structs, or null if none."""
    changed_fields = [
        when(~old[field].eqNullSafe(new[field]), field) for field in fields
    ]
    return null_if_empty(concat_ws(",", *changed_fields))
