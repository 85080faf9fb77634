"""Lenient parsers: text that does not parse becomes null and never raises.

Spark's own casts are looser than a plain number or ISO-time grammar: they read
'1d', '0x1p3' and 'NaN' as doubles and a bare '10:00:00' as today's time. Each
parser therefore guards the try_cast with a pattern of the accepted grammar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from connscrub.functions.text import _col

# Decimal or exponent notation: optional sign, digits with an optional fraction
# or a fraction alone, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optional sign and inf or infinity, in any case.
INFINITY_PATTERN = r"^[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"
# A calendar date, a space or T, a time with up to six fraction digits, then
# optionally Z or a +HH:MM / -HH:MM offset.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def is_numeric_text(c: Column | str) -> Column:
    """True when the text is a decimal/exponent number or an infinity; null for null."""
    col = _col(c)
    return col.rlike(DECIMAL_PATTERN) | col.rlike(INFINITY_PATTERN)


def parse_double(c: Column | str) -> Column:
    """Text to double under the number grammar above; anything else is null (never NaN)."""
    col = _col(c)
    return F.when(is_numeric_text(col), col.try_cast("double"))


def parse_boolean(c: Column | str) -> Column:
    """'true'/'false' in any case to a boolean; everything else (unstripped) is null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO date-time text to a UTC instant.

    The date and time are read as UTC, then a +HH:MM / -HH:MM offset (hours up
    to 23, minutes up to 59) is subtracted in microseconds, so any offset the
    grammar allows converts, and the result never depends on the session time
    zone. Impossible dates and times give null.
    """
    col = _col(c)
    offset = F.regexp_extract(col, _ZONE_SUFFIX, 1)
    local = F.left(col, F.length(col) - F.length(offset))
    base = F.concat(local, F.lit("Z")).try_cast("timestamp")
    hours = F.substring(offset, 2, 2).try_cast("int")
    minutes = F.substring(offset, 5, 2).try_cast("int")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    shift = F.when(offset.isin("", "Z"), F.lit(0)).when(
        (hours <= 23) & (minutes <= 59), sign * (hours * 60 + minutes)
    )
    micros = F.unix_micros(base) - shift.cast("bigint") * F.lit(60_000_000)
    return F.when(col.rlike(ISO_DATETIME_PATTERN), F.timestamp_micros(micros))
