"""Lenient number and timestamp parsers. Malformed strings return null instead of raising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimhouse.functions.naming import quoted

_PLAIN_NUMBER_PATTERN = r"\A\d{1,18}+(?:\.\d{1,18}+)?+\z"
_DECIMAL_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
# Group 1 captures the local timestamp. A time zone may follow a time, but not a date alone.
_ISO_TIMESTAMP_PATTERN = (
    rf"\A *+({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?= *+\z)))(?:{_TIMEZONE_PATTERN})? *+\z"
)


def whole_number(column: str) -> Column:
    """Parse a decimal number as a bigint, rounding half away from zero.

    Accepts a sign, fractional part, exponent and surrounding spaces, so ``' 2.5 '`` is 3 and
    ``'1e2'`` is 100. Returns null for malformed input and values that overflow 64 bits.
    """
    text = f"cast({quoted(column)} AS string)"
    # Fast paths: plain numbers are rounded with string operations; single digits also skip the regex.
    is_digit = f"octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'"
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS bigint)"
    rounds_up = f"contains({text}, '.') AND substring_index({text}, '.', -1) >= '5'"
    # Check the magnitude as a double to keep extreme exponents out of decimal arithmetic.
    magnitude = f"abs(try_cast({text} AS double))"
    return F.expr(f"""
        CASE
            WHEN {is_digit} THEN try_cast({text} AS bigint)
            WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {integer_part} + if({rounds_up}, 1, 0)
            WHEN {text} NOT RLIKE r'{_DECIMAL_NUMBER_PATTERN}' THEN NULL
            WHEN {magnitude} < 0.25 THEN 0
            WHEN {magnitude} < 1e19 THEN try_cast(try_cast({text} AS decimal(38, 0)) AS bigint)
        END
    """)


def local_timestamp(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 date or timestamp as a ``timestamp_ntz``, ignoring any ``Z`` or offset.

    ``formats`` are fallback Spark datetime patterns, tried in order for non-ISO input. Invalid
    dates and unparseable strings return null. The result is independent of the session time zone.
    """
    text = F.col(column).cast("string")
    iso_timestamp = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    return F.coalesce(
        iso_timestamp,
        *(_parse_formatted_timestamp(text, pattern) for pattern in formats),
    )


def _parse_formatted_timestamp(text: Column, pattern: str) -> Column:
    # try_to_timestamp uses the session time zone and to_timestamp_ntz raises on malformed input;
    # from_json does neither.
    json_record = F.to_json(F.struct(F.trim(text).alias("at")))
    return F.from_json(
        json_record, "at timestamp_ntz", {"timestampNTZFormat": pattern}
    )["at"]
