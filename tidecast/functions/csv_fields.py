"""Strict RFC 4180 field splitting and type casting.

``from_csv`` silently repairs malformed quoting and needs the field count in advance. These expressions
flag malformed records instead, and support files with different headers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.functions.dates import parse_iso_date, parse_iso_timestamp

# Field values treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?\d++\z",
    "double": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    "boolean": r"\A(?i:true|false)\z",
}


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Return null if it is empty or has malformed quoting."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.rlike(r'\A[^"\r\n]++\z'), F.split(record, ",")).when(
        (record != "") & record.rlike(_RECORD_PATTERN),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_value(field: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the field's text, or null if it is a null token (including the empty string by default)."""
    return F.when(~field.isin(*null_tokens), field)


def matches_type(value: Column, data_type: str) -> Column:
    """Check whether the text matches the pattern for the given type: ``bigint``, ``double`` or ``boolean``."""
    return value.rlike(_TYPE_PATTERNS[data_type])


def try_cast_value(value: Column, data_type: str) -> Column:
    """Cast text to the given type without trimming or format inference. Return null if it is invalid."""
    if data_type == "string":
        return value
    if data_type == "date":
        return parse_iso_date(value)
    if data_type == "timestamp_ntz":
        return parse_iso_timestamp(value)
    if data_type in _TYPE_PATTERNS:
        return F.when(matches_type(value, data_type), value.try_cast(data_type))
    raise ValueError(f"unsupported CSV field type {data_type!r}")
