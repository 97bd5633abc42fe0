"""Time arithmetic on TIMESTAMP_NTZ columns that holds UTC wall-clock time.

Everything here is plain microsecond arithmetic, so results never depend on the
session time zone (``date_trunc`` and casts through TIMESTAMP do).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

def ntz_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding exactly this wall-clock time.

    Built from text: a Python datetime literal would pass through the session
    time zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch() -> Column:
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ literal."""
    return ntz_literal(datetime(1970, 1, 1))

MICROS_PER_MINUTE = 60_000_000


def col(name: str) -> Column:
    """Column by exact name; dots, blanks and backticks are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def _as_col(c: str | Column) -> Column:
    return col(c) if isinstance(c, str) else c


def width_micros(width: timedelta) -> int:
    """A positive fixed width in whole microseconds."""
    us = (width.days * 86_400 + width.seconds) * 1_000_000 + width.microseconds
    if us <= 0:
        raise ValueError(f"bin width must be positive, got {width!r}")
    return us


def _micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (both TIMESTAMP_NTZ), as BIGINT.

    NTZ minus NTZ is a day-time interval computed without any time zone; it is
    read out as seconds with six decimals. (``timestampdiff`` would cast both
    sides through the session time zone.)
    """
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def epoch_micros(time: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ column (BIGINT)."""
    return _micros_between(epoch(), _as_col(time))


def slot_start(time: str | Column, width: timedelta) -> Column:
    """Start of the slot ``[start, start + width)`` since the epoch, by Spark's own tumbling window.

    Much cheaper per row than :func:`time_bin`. Rows with a null time are
    dropped, and one select, filter or grouping can hold only one such column.
    """
    return F.window(_as_col(time), f"{width_micros(width)} microseconds")["start"]


def floor_micros(time: str | Column, width: timedelta, origin: Column | None = None) -> Column:
    """Index of the fixed-width slot holding ``time``, counted from ``origin``.

    A BIGINT, cheaper than a timestamp as a grouping key. Slots are
    ``[origin + k*width, origin + (k+1)*width)``; the origin defaults to the epoch.
    """
    w = width_micros(width)
    t = _as_col(time)
    d = epoch_micros(t) if origin is None else _micros_between(origin, t)
    # d - pmod(d, w) is an exact multiple of w, so the division is exact.
    return ((d - F.pmod(d, F.lit(w))) / F.lit(w)).cast("bigint")


def time_bin(time: str | Column, width: timedelta, origin: Column | None = None) -> Column:
    """Start of the fixed-width bin ``[start, start + width)`` that holds ``time``.

    Bins are whole multiples of ``width`` since ``origin`` (default the epoch,
    which matches midnight alignment for any width dividing 24 hours).
    """
    w = width_micros(width)
    t = _as_col(time)
    d = epoch_micros(t) if origin is None else _micros_between(origin, t)
    return add_micros(t, -F.pmod(d, F.lit(w)))


def truncate_minute(time: str | Column) -> Column:
    """``time`` with seconds and fractions set to zero."""
    return time_bin(time, timedelta(minutes=1))


def add_micros(time: Column, micros: Column) -> Column:
    """A TIMESTAMP_NTZ moved by a number of microseconds, without any time zone."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    return time + F.make_dt_interval(secs=seconds)


def micros_to_ntz(micros: Column) -> Column:
    """Microseconds since the epoch as a TIMESTAMP_NTZ."""
    return add_micros(epoch(), micros)


def retention_cutoff(now: datetime, retention: timedelta = timedelta(days=29)) -> Column:
    """``now - retention`` as a TIMESTAMP_NTZ literal, fixed once per run."""
    return ntz_literal(now - retention)


def to_event_time(time: str | Column) -> Column:
    """The instant a UTC TIMESTAMP_NTZ denotes, as TIMESTAMP (for watermarks)."""
    return F.timestamp_micros(epoch_micros(time))


def from_event_time(ts: str | Column) -> Column:
    """Inverse of :func:`to_event_time`: TIMESTAMP instant to UTC TIMESTAMP_NTZ."""
    return micros_to_ntz(F.unix_micros(_as_col(ts)))
