"""Event-time helpers: epoch conversion and epoch-aligned window bounds.

Window bounds are computed with integer arithmetic on epoch values, so a
tumbling window is a single projection inside whole-stage code generation and
never an ``Expand``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS = 1000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_ts(c) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(col_(c))


def s_to_ts(c) -> Column:
    """Epoch seconds to a UTC timestamp."""
    return F.timestamp_seconds(col_(c))


def ts_to_ms(c) -> Column:
    """A timestamp to epoch milliseconds (truncating microseconds)."""
    return F.unix_millis(col_(c))


def ts_to_us(c) -> Column:
    return F.unix_micros(col_(c))


def floor_to(c, size: int, offset: int = 0) -> Column:
    """Largest ``offset + k * size`` not after ``c`` (any sign of ``c``)."""
    c = col_(c)
    return c - F.pmod(c - F.lit(offset), F.lit(size))


def parse_duration_ms(d) -> int:
    """Duration as milliseconds: an int is taken as ms; strings like '5 seconds', '10 min', '2s'."""
    if isinstance(d, (int, float)):
        return int(d)
    text = str(d).strip().lower()
    units = {
        "ms": 1, "millisecond": 1, "milliseconds": 1,
        "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
        "m": 60000, "min": 60000, "minute": 60000, "minutes": 60000,
        "h": 3600000, "hour": 3600000, "hours": 3600000,
        "d": 86400000, "day": 86400000, "days": 86400000,
    }
    num = ""
    i = 0
    while i < len(text) and (text[i].isdigit() or text[i] == "."):
        num += text[i]
        i += 1
    unit = text[i:].strip() or "ms"
    if unit not in units:
        raise ValueError(f"unknown duration unit in {d!r}")
    return int(float(num) * units[unit])


def derive_event_time(df, ts_col: str = "ts", unit: str = "ms", out: str = "event_time",
                      drop_millis: bool = False):
    """Add an event-time column from epoch ``ms`` or ``s``.

    ``drop_millis`` gives the DDL form ``TO_TIMESTAMP(FROM_UNIXTIME(ts / 1000))``,
    which keeps whole seconds only.
    """
    c = F.col(ts_col)
    if unit == "s":
        return df.withColumn(out, s_to_ts(c))
    if drop_millis:
        return df.withColumn(out, F.timestamp_seconds(F.floor(c / MS)))
    return df.withColumn(out, ms_to_ts(c))


def stamp_arrival_time(df, out: str = "proc_time", clock: str | None = None):
    """Add a processing-time column: the job's clock, or a caller's clock column."""
    return df.withColumn(out, F.col(clock) if clock else F.current_timestamp())
