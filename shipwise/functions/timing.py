"""Column expressions for order timing, flags and text dates.

All are built-in Spark expressions, so they compile into whole-stage code and
run next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000.0
_MICROS_PER_HOUR = 3_600_000_000.0


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end``, both naive.

    The timestamps are subtracted as they are; ``timestamp_diff`` would first
    read them in the session's time zone."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` (negative when end is earlier).

    Microsecond differences of naive timestamps, so no time zone or daylight
    saving rule can shift a duration.
    """
    return micros_between(start, end) / F.lit(_MICROS_PER_DAY)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(_MICROS_PER_HOUR)


def false_if_null(flag: Column) -> Column:
    """A predicate that is false, never null, when its input is missing."""
    return F.coalesce(flag, F.lit(False))


def is_late(delay_days: str | Column) -> Column:
    """Delivered strictly after the promise; a missing delay counts as on time."""
    return false_if_null(_col(delay_days) > 0)


def is_bad_review(score: str | Column, max_score: int = 2) -> Column:
    """A review scored ``max_score`` or lower; no review counts as not bad."""
    return false_if_null(_col(score) <= max_score)


def as_int(flag: Column) -> Column:
    return flag.cast("int")


def purchase_weekday(ts: str | Column) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(ts))


def month_label(ts: str | Column) -> Column:
    """Calendar month as 'YYYY-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")


# Review dates are stored as text; only this exact shape is a date.
REVIEW_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def parse_review_date(text: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' to a naive timestamp; anything else, including an
    impossible calendar date, gives null. No time zone is involved."""
    c = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(c.rlike(REVIEW_DATE_PATTERN), parsed)


def date_unparsed(text: str | Column) -> Column:
    """True for a non-empty date string that does not parse."""
    c = _col(text)
    return (c.isNotNull() & (c != "") & parse_review_date(c).isNull()).cast("int")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
