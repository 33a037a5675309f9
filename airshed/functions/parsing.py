"""Parsing of the feed's text values: times, whole numbers and decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.schema import MISSING_MARKER

# A decimal number as the feed writes it: optional sign, digits, optional point
# and digits. ``\z`` anchors at the very end, so a trailing newline does not pass.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same with an optional exponent, for bare JSON numbers.
JSON_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Feed time text ``dd-MM-yyyy HH:mm:ss``; minutes and seconds below 60.
TIME_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_snapshot_time(text) -> Column:
    """Parse ``dd-MM-yyyy HH:mm:ss`` into a zone-free timestamp, else null.

    The fields are cut out by position and assembled with
    ``try_make_timestamp_ntz``, so no session time zone or daylight-saving gap
    can shift the wall-clock value, and impossible dates (31-02, hour 24) give
    null instead of an error.
    """
    t = _col(text)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    return F.when(
        t.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2),
                                 part(12, 2), part(15, 2), part(18, 2)),
    )


def is_decimal_text(text) -> Column:
    """True when the text is a plain decimal number (no exponent, no spaces)."""
    return _col(text).rlike(DECIMAL_PATTERN)


def is_integer_text(text) -> Column:
    return _col(text).rlike(INTEGER_PATTERN)


def round_half_up_text(text) -> Column:
    """Round decimal text to a whole number, halves away from zero, exactly.

    Works on the digits themselves: the integer part plus one when the first
    fractional digit is 5 or more, with the sign applied last. No binary
    floating point and no intermediate decimal scale is involved. Call it only
    on text that passed :func:`is_decimal_text`.
    """
    t = _col(text)
    unsigned = F.regexp_replace(t, r"^[+-]", "")
    whole = F.substring_index(unsigned, ".", 1).cast("bigint")
    first_fraction = F.regexp_extract(unsigned, r"\.([0-9])", 1)
    magnitude = whole + F.when(first_fraction >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    return F.when(t.startswith("-"), -magnitude).otherwise(magnitude)


def reading_value(text, fill: int = 0, marker: str = MISSING_MARKER) -> Column:
    """A reading's text as a whole number; null and the missing marker give ``fill``.

    Any other non-numeric text fails the job with the offending value, since the
    feed's strict numeric step rejects it.
    """
    t = _col(text)
    return (
        F.when(t.isNull() | (t == F.lit(marker)), F.lit(fill).cast("bigint"))
        .when(is_decimal_text(t), round_half_up_text(t))
        .otherwise(F.raise_error(F.concat(F.lit("reading is not a number: "), t)).cast("bigint"))
    )


def strict_decimal(text, dtype: str, pattern: str = DECIMAL_PATTERN) -> Column:
    """Text as a decimal type, rounded half up; null stays null.

    Text that is not a number fails the job rather than becoming null.
    """
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast(dtype))
        .when(t.rlike(pattern), t.cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit("not a decimal number: "), t)).cast(dtype))
    )


def decimal_text(text, dtype: str) -> Column:
    """Like :func:`strict_decimal` but also accepts an exponent (bare JSON numbers)."""
    return strict_decimal(text, dtype, JSON_NUMBER_PATTERN)


def single_json_value(text: Column) -> Column:
    """An array whose first element is the JSON value ``text``; null unless ``text`` is one whole value.

    The JSON parser stops after the first value. Here the text stands in an array before its own
    length, which is found in second place only if nothing but one value comes before it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.length(text), F.lit("]")))
    return F.get(F.filter(F.array(wrapped), lambda v: F.try_variant_get(v, "$[1]", "int") == F.length(text)), F.lit(0))
