"""Timestamp formatting and durations for partitions, keys and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day partitions (yyyy-MM-dd), log seconds (yyyy-MM-dd HH:mm:ss), report clock times (HH:mm:ss),
# compact event keys (yyyyMMddHHmmss) and completion markers (yyyyMMdd_HHmmss).
STAMPS = ("day", "second", "clock", "compact", "marker")


def stamp(ts: Column, name: str) -> Column:
    """One stamp form of a zone-less time. It is cut from the time's own text, as
    formatting by pattern would read the time in the session's zone first and
    shift what falls into a daylight-saving gap."""
    text = ts.cast("timestamp_ntz").cast("string")
    day, clock = F.substring(text, 1, 10), F.substring(text, 12, 8)
    digits = lambda part: F.translate(part, "-:", "")
    return {"day": day, "second": F.substring(text, 1, 19), "clock": clock,
            "compact": F.concat(digits(day), digits(clock)),
            "marker": F.concat(digits(day), F.lit("_"), digits(clock))}[name]


def format_stamps(ts: Column) -> list[Column]:
    """All stamp forms of ``ts``, each aliased by its name."""
    return [stamp(ts, name).alias(name) for name in STAMPS]


def seconds_between(start: Column, end: Column) -> Column:
    """End minus start in seconds, exact to the microsecond, as a decimal. Both
    are zone-less, so no daylight-saving hour is lost or gained."""
    gap = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), gap).cast("decimal(18,6)")
    return part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")


def duration_text(seconds: Column, missing: str = "N/A") -> Column:
    """`4.50s` form, two decimals rounded half away from zero; ``missing`` for null."""
    rounded = F.round(seconds.cast("decimal(30,6)"), 2).cast("decimal(30,2)")
    text = F.concat(rounded.cast("string"), F.lit("s"))
    return F.coalesce(text, F.lit(missing))
