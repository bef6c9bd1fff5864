"""Column expressions used across the jobs (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60_000
SCAN_BUCKET_MS = 600_000  # time slice for splitting hot keys in ordered scans
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(col_(ts))


def window_start_ms(ts, size_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned tumbling window of ``size_ms`` holding ``ts``."""
    ms = epoch_ms(ts)
    return ms - F.pmod(ms, F.lit(size_ms))


def ms_to_ts(ms) -> Column:
    return F.timestamp_millis(col_(ms))


def utc_day(ts) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / F.lit(DAY_MS)).cast("int"))


def window_key(title, start_ms, end_ms) -> Column:
    """``title#start_end`` in decimal epoch ms, with no escaping."""
    return F.concat(col_(title), F.lit("#"), col_(start_ms).cast("string"), F.lit("_"), col_(end_ms).cast("string"))


def long_to_be_bytes(n) -> Column:
    """A long as 8 bytes, big-endian two's complement (300 -> 00..01 2C)."""
    return F.unhex(F.lpad(F.hex(col_(n).cast("long")), 16, "0"))


def be_bytes_to_long(b) -> Column:
    """8 big-endian bytes read as a signed long; null unless exactly 8 bytes."""
    b = col_(b)
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).try_cast("long"))


def decimal_text_to_long(s) -> Column:
    """Unsigned decimal text to a long; null when not all digits or too large."""
    s = col_(s)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("long"))


def customer_number(s) -> Column:
    """A customer id text read as a base-10 integer after trimming spaces.

    Sign and leading zeros are allowed; any other text, empty or null gives
    null (tabs and other whitespace are not trimmed).
    """
    t = F.btrim(col_(s), F.lit(" "))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("long"))


def utf8_text(b) -> Column:
    """Binary payload read as UTF-8 text (bytes are taken as they are)."""
    return col_(b).cast("string")
