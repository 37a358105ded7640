"""Calendar arithmetic used by snapshots, labels, lookbacks and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookback windows: day gaps 1..359 before a snapshot, in four 90-day buckets.
LOOKBACK_MIN_DAYS, LOOKBACK_MAX_DAYS, BUCKET_DAYS = 1, 359, 90
# Person ages outside this range are recorded as 0.
MIN_AGE, MAX_AGE = 18, 100


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def month_start_of_index(idx: Column) -> Column:
    return F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def first_month_start_on_or_after(ts: Column) -> Column:
    """The first month start D with date(ts) <= D."""
    d = F.to_date(ts)
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))


def first_month_start_after(ts: Column) -> Column:
    """The first month start D with ts < D (timestamps; midnight of D is not before D)."""
    return F.add_months(F.trunc(F.to_date(ts), "month"), 1)


def yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_at(at: Column, birth_text: Column, custtype: Column, person_code: int = 4) -> Column:
    """Whole years between a text birth date (first 10 characters, YYYY-MM-DD) and
    ``at``; -1 for non-persons, 0 for persons outside 18..100 or with an unreadable date."""
    birth = F.try_to_date(F.substring(birth_text, 1, 10), "yyyy-MM-dd")
    years = F.floor((yyyymmdd(at) - yyyymmdd(birth)) / 10000).cast("int")
    person_age = F.when(years.between(MIN_AGE, MAX_AGE), years).otherwise(0)
    return F.when(custtype == person_code, person_age).otherwise(-1).cast("int")


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, independent of
    the session time zone (no daylight-saving gaps or overlaps)."""
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their fraction
    return (F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000
            + F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def epoch_ms_year(ms: Column) -> Column:
    """Calendar year (UTC) of an epoch-milliseconds instant."""
    return F.year(F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int")))


def day_gap(later_day: Column, ts: Column) -> Column:
    return F.datediff(later_day, F.to_date(ts))


def recency_bucket(gap: Column, width: int = BUCKET_DAYS) -> Column:
    return F.floor(gap / width).cast("int")


def parse_update_time(text: Column) -> Column:
    """First 19 characters as ``YYYY-MM-DD HH:MM:SS``, with 'T' or a blank between
    date and time; NULL if unreadable. Built from the text's own fields, so the
    session time zone plays no part."""
    head = F.substring(text, 1, 19)
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$")

    def part(start: int, length: int) -> Column:
        return F.substring(head, start, length).cast("int")

    return F.when(shaped, F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                                   part(18, 2)))
