"""Date and time column functions.

Three week definitions are in use and kept apart: weeks ending on Monday
(resampling), weeks starting on Sunday for boundary counting (``datediff``),
and Sunday-start weeks counted within the year (load activity).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_SUNDAY = "1970-01-04"


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock time, from its calendar fields.

    Field extraction and date differences involve no time zone, unlike casts
    between timestamp types or timestamp arithmetic, which pass through the
    session zone (and so shift at daylight-saving gaps).
    """
    t = ts.cast("timestamp_ntz")
    whole = (F.datediff(F.to_date(t), _epoch_date()).cast("long") * 86400
             + F.hour(t) * 3600 + F.minute(t) * 60)
    return whole * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def from_epoch_micros(us: Column) -> Column:
    """A timestamp without zone from microseconds since 1970-01-01, built from calendar fields."""
    days = F.floor(us / F.lit(86_400_000_000))
    rest = us - days * F.lit(86_400_000_000)
    d = F.date_add(_epoch_date(), days.cast("int"))
    secs = (rest % 60_000_000).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.floor(rest / 3_600_000_000).cast("int"),
                                F.floor((rest % 3_600_000_000) / 60_000_000).cast("int"), secs.cast("decimal(8,6)"))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds (fractional), computed on wall-clock values."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1e6)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def step_to_time(step: Column, origin: str, jitter_key: Sequence[Column] | None = None,
                 max_jitter_seconds: int = 360) -> dict[str, Column]:
    """Event time from an hour counter: origin + round-half-even(step / 24) days + step % 24 hours.

    The jitter (0 to ``max_jitter_seconds``) comes from a hash of the row, so it
    is the same on every run and on every executor.
    """
    hour = (step % 24).cast("int")
    day_offset = F.bround(step / F.lit(24.0), 0).cast("int")
    event_date = F.date_add(F.lit(origin).cast("date"), day_offset)
    jitter = F.lit(0)
    if jitter_key:
        jitter = F.pmod(F.xxhash64(*jitter_key), F.lit(max_jitter_seconds + 1))
    if max_jitter_seconds >= 3600:
        raise ValueError("the jitter must stay under an hour")
    # Hour 23 plus under an hour of jitter stays inside the day, so the time is built from fields.
    event_ts = F.make_timestamp_ntz(F.year(event_date), F.month(event_date), F.dayofmonth(event_date), hour,
                                    F.floor(jitter / 60).cast("int"), (jitter % 60).cast("decimal(8,6)"))
    return {"hour_of_day": hour, "day_offset": day_offset, "event_date": event_date, "event_ts": event_ts}


def week_ending_monday(d: str | Column) -> Column:
    """The first Monday on or after the date."""
    return F.next_day(F.date_sub(F.to_date(_c(d)), 1), "Mon")


def last_day_of(d: str | Column, part: str = "month") -> Column:
    """Last day of the month, quarter or year containing the date."""
    start = F.trunc(F.to_date(_c(d)), part)
    months = {"month": 1, "quarter": 3, "year": 12}[part]
    return F.date_sub(F.add_months(start, months), 1)


_UNIT_MICROS = {"week": 7 * 86_400_000_000, "day": 86_400_000_000, "hour": 3_600_000_000,
                "minute": 60_000_000, "second": 1_000_000}
_UNIT_MONTHS = {"year": 12, "quarter": 3, "month": 1}


def dateadd(part: str, n: Column | int, ts: str | Column) -> Column:
    """Add ``n`` units of ``part`` (year, quarter, month, week, day, hour, minute, second).

    Wall-clock arithmetic on calendar fields: months keep the time of day and
    clamp to the month's last day; no time zone is involved.
    """
    n = n if isinstance(n, Column) else F.lit(n)
    t = _c(ts).cast("timestamp_ntz")
    part = part.lower()
    if part in _UNIT_MICROS:
        return from_epoch_micros(epoch_micros(t) + n.cast("long") * _UNIT_MICROS[part])
    if part in _UNIT_MONTHS:
        day_start = epoch_micros(F.to_date(t).cast("timestamp_ntz"))
        moved = F.add_months(F.to_date(t), n * _UNIT_MONTHS[part])
        return from_epoch_micros(epoch_micros(moved.cast("timestamp_ntz")) + (epoch_micros(t) - day_start))
    raise ValueError(f"unknown date part {part!r}")


def datediff(a: str | Column, b: str | Column, part: str) -> Column:
    """Number of ``part`` boundaries crossed from ``a`` to ``b`` (weeks start on Sunday)."""
    a, b = _c(a), _c(b)
    part = part.lower()
    if part == "year":
        return F.year(b) - F.year(a)
    if part == "quarter":
        return (F.year(b) * 4 + F.quarter(b)) - (F.year(a) * 4 + F.quarter(a))
    if part == "month":
        return (F.year(b) * 12 + F.month(b)) - (F.year(a) * 12 + F.month(a))
    days = F.datediff(F.to_date(b), F.to_date(a))
    if part == "day":
        return days
    if part == "week":
        ordinal = lambda x: F.floor(F.datediff(F.to_date(x), F.lit(_EPOCH_SUNDAY).cast("date")) / 7)
        return (ordinal(b) - ordinal(a)).cast("int")
    unit = {"hour": 3600, "minute": 60, "second": 1}
    if part in unit:
        size = unit[part]
        ordinal = lambda x: F.floor(epoch_micros(x) / (size * 1_000_000))
        return (ordinal(b) - ordinal(a)).cast("long")
    if part in ("millisecond", "microsecond"):
        size = 1000 if part == "millisecond" else 1
        ordinal = lambda x: F.floor(epoch_micros(x) / size)
        return (ordinal(b) - ordinal(a)).cast("long")
    raise ValueError(f"unknown date part {part!r}")


def timestamp_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus '.fraction' without trailing zeros when non-zero."""
    ts = _c(ts)
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(ts.isNull(), None).when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def epoch_millis_to_ts(ms: str | Column) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 UTC as a timestamp without zone.

    Built from calendar fields, so the session time zone plays no part.
    """
    return from_epoch_micros(_c(ms).cast("long") * 1000)


def parse_timestamp(text: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Trimmed text read with one format; anything else gives NULL."""
    t = F.trim(_c(text))
    if fmt != "yyyy-MM-dd HH:mm:ss":
        pattern = "^" + fmt.replace("yyyy", r"\d{4}").replace("MM", r"\d{2}").replace("dd", r"\d{2}") \
            .replace("HH", r"\d{2}").replace("mm", r"\d{2}").replace("ss", r"\d{2}") + "$"
        return F.when(t.rlike(pattern), F.try_to_timestamp(t, F.lit(fmt)).cast("timestamp_ntz"))
    # Built from its parts, so no time zone is involved and impossible dates give NULL.
    parts = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
    part = lambda i: F.regexp_extract(t, parts, i).cast("int")
    return F.when(t.rlike(parts), F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                                          part(6).cast("decimal(8,6)")))


def date_key(d: str | Column) -> Column:
    """yyyyMMdd as an integer."""
    return F.date_format(_c(d), "yyyyMMdd").cast("int")


def date_spine(spark, start: str, end: str, name: str = "date_day"):
    """Every day from start to end inclusive; an error when end is before start."""
    if end < start:
        raise ValueError(f"end {end} is before start {start}")
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                                 .alias(name))


def recent_partitions(spark, as_of: str, days: int = 30):
    """Distinct (year, month) of the last ``days`` days up to as_of, for partition pruning."""
    start = F.date_sub(F.lit(as_of).cast("date"), days - 1)
    spine = spark.range(1).select(F.explode(F.sequence(start, F.lit(as_of).cast("date"))).alias("d"))
    return spine.select(F.year("d").alias("year"), F.month("d").alias("month")).distinct()
