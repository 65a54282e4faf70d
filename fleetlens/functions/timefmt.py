"""Time expressions: ISO text, local calendar features and display labels.

Stored instants are UTC (the session clock is UTC). Local time is a fixed
offset, +08:00 by default, applied with ``from_utc_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+08:00"

# Accepted ISO date-time text: date, 'T' or space, time, optional fraction,
# optional 'Z' or numeric offset.
ISO_TIMESTAMP_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(text: Column | str) -> Column:
    """ISO-8601 text (no offset means UTC) to a timestamp; anything else gives null."""
    text = _c(text)
    return F.when(text.rlike(ISO_TIMESTAMP_RE), F.try_to_timestamp(text))


def iso_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` unless the microseconds are zero."""
    ts = _c(ts)
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac)


def to_local(ts: Column | str, tz: str = LOCAL_OFFSET) -> Column:
    """Wall-clock time at ``tz`` of a UTC instant."""
    return F.from_utc_timestamp(_c(ts), tz)


def local_dow(ts: Column | str, tz: str = LOCAL_OFFSET) -> Column:
    """Weekday at ``tz``: 1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(to_local(ts, tz)).cast("int")


def local_hhmm(ts: Column | str, tz: str = LOCAL_OFFSET) -> Column:
    """Clock time at ``tz`` as the integer HHmm (00:05 is 5, 20:57 is 2057)."""
    local = to_local(ts, tz)
    return (F.hour(local) * 100 + F.minute(local)).cast("int")


def with_calendar(df, ts: str = "created_at", tz: str = LOCAL_OFFSET):
    """Add ``dow`` and ``time`` (HHmm) of ``ts`` at ``tz``; ``ts`` itself is not shifted."""
    return df.withColumn("dow", local_dow(ts, tz)).withColumn("time", local_hhmm(ts, tz))


def minute_label(minute_index: Column) -> Column:
    """Minute of day as zero-padded ``HH:MM`` (5 gives 00:05)."""
    return F.concat(F.lpad((minute_index / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((minute_index % 60).cast("string"), 2, "0"))


def minute_window(as_of: str, minute: int) -> tuple[str, str]:
    """Half-open UTC bounds ``[t, t + 1 min)`` where ``t`` is midnight of the day
    before ``as_of`` plus ``minute`` minutes (minutes past 1439 roll over)."""
    import datetime as dt
    if not isinstance(minute, int) or minute < 0:
        raise ValueError("minute must be a non-negative integer")
    day = dt.date.fromisoformat(as_of) - dt.timedelta(days=1)
    start = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=minute)
    end = start + dt.timedelta(minutes=1)
    return start.isoformat(sep=" "), end.isoformat(sep=" ")
