"""Date parsing that judges each value on its own, independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import col, strip

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss with up to 6 fractional digits.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
# M/d/yyyy with one- or two-digit month and day.
US_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Timestamps outside these years cannot be held at nanosecond precision and are treated as invalid.
FIRST_YEAR = 1678
LAST_YEAR = 2261


def _int(s: Column) -> Column:
    return s.cast("int")


def _build(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column,
           micros: Column) -> Column:
    valid = (year.between(FIRST_YEAR, LAST_YEAR) & (hour <= 23) & (minute <= 59) & (second <= 59))
    seconds = F.concat(second.cast("string"), F.lit("."), F.lpad(micros.cast("string"), 6, "0")).cast("decimal(8,6)")
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))


def coerce_timestamp(c: str | Column) -> Column:
    """Zone-less timestamp for ISO or M/d/yyyy text that names a real moment in 1678-2261; else null."""
    return read_timestamp(strip(c))


def read_timestamp(s: Column) -> Column:
    """:func:`coerce_timestamp` of text that is stripped already."""
    iso = s.rlike(ISO_PATTERN)
    has_time = F.length(s) >= 19
    frac = F.when(F.length(s) > 20, F.rpad(F.substring(s, 21, 6), 6, "0")).otherwise(F.lit("0"))
    iso_ts = _build(
        _int(F.substring(s, 1, 4)), _int(F.substring(s, 6, 2)), _int(F.substring(s, 9, 2)),
        F.when(has_time, _int(F.substring(s, 12, 2))).otherwise(F.lit(0)),
        F.when(has_time, _int(F.substring(s, 15, 2))).otherwise(F.lit(0)),
        F.when(has_time, _int(F.substring(s, 18, 2))).otherwise(F.lit(0)),
        F.when(has_time, _int(frac)).otherwise(F.lit(0)),
    )
    parts = F.split(s, "/")
    zero = F.lit(0)
    us_ts = _build(_int(parts.getItem(2)), _int(parts.getItem(0)), _int(parts.getItem(1)), zero, zero, zero, zero)
    return F.when(iso, iso_ts).when(s.rlike(US_PATTERN), us_ts)


def date_spelling(c: str | Column) -> Column:
    """Which spelling a date cell uses: missing, iso_date, iso_datetime, us_slash or invalid.

    ``c`` is expected to be already cleaned of missing-value spellings. A value only counts as a known
    spelling when it also parses to a real timestamp.
    """
    s = strip(c)
    parsed = coerce_timestamp(c)
    return (
        F.when(col(c).isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(s.rlike(US_PATTERN), F.lit("us_slash"))
        .when(F.length(s) > 10, F.lit("iso_datetime"))
        .otherwise(F.lit("iso_date"))
    )


def truncate_to_millis(c: str | Column) -> Column:
    """Drop sub-millisecond digits of a zone-less timestamp (truncation, not rounding)."""
    t = col(c)
    sub_milli = (F.date_part(F.lit("SECOND"), t) * F.lit(1000000)).cast("bigint") % F.lit(1000)
    return F.timestamp_add("MICROSECOND", -sub_milli, t)
