"""Instants, epoch milliseconds and window bounds as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant in UTC: date, 'T', time, an optional fraction, 'Z'.
_ISO_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"
_ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant text ('T' and 'Z' required) to a timestamp; else null.

    The pattern reads the zone from the text, so the result does not depend on
    the session time zone.  Times are cut to milliseconds.
    """
    ts = F.try_to_timestamp(text, F.lit(_ISO_INSTANT_PATTERN))
    return F.when(text.rlike(_ISO_INSTANT_TEXT), F.timestamp_millis(F.unix_millis(ts)))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def format_instant_millis(ms: Column) -> Column:
    """Epoch milliseconds to instant text.

    UTC ``YYYY-MM-DDTHH:MM:SS``, then ``.mmm`` only when the milliseconds are
    not zero, then ``Z``, whatever the session time zone.
    """
    day_ms = F.pmod(ms, F.lit(86_400_000))
    frac = F.pmod(ms, F.lit(1000))

    def clock(unit_ms: int, most: int) -> Column:
        return F.lpad(F.pmod(F.floor(day_ms / unit_ms), F.lit(most)).cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(((ms - day_ms) / 86_400_000).cast("int")).cast("string"), F.lit("T"),
        clock(3_600_000, 24), F.lit(":"), clock(60_000, 60), F.lit(":"), clock(1000, 60),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"))).otherwise(F.lit("")),
        F.lit("Z"),
    )


def format_instant(ts: Column) -> Column:
    return format_instant_millis(F.unix_millis(ts))


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ts``."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def windowed_key_label(key: Column, start_ms: Column, end_ms: Column) -> Column:
    """The text label of a windowed key: ``[key@start_ms/end_ms]``."""
    return F.concat(F.lit("["), key, F.lit("@"), start_ms.cast("string"), F.lit("/"),
                    end_ms.cast("string"), F.lit("]"))
