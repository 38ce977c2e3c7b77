"""Calendar and duration expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions._cols import col

MICROS_PER_HOUR = 3_600_000_000.0


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal, so comparisons with ``timestamp_ntz``
    columns need no cast on the column side."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed number of midnights between the calendar dates of two times;
    NULL when either is NULL. 23:59 to 00:01 the next day is 1."""
    return F.datediff(col(end), col(start))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional hours from ``start`` to ``end`` at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_HOUR)


# Formatting a zone-less time goes through the session time zone, where a
# wall-clock time can fall in a daylight-saving gap. Labels are therefore
# built from the calendar date's parts, which need no zone.

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def month_name(ts: Column | str) -> Column:
    """Full English month name, such as ``January``."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    month = F.month(F.to_date(col(ts)))
    return F.when(month.isNotNull(), F.element_at(names, month))


def year_label(ts: Column | str) -> Column:
    """Four-digit year as text."""
    return F.lpad(F.year(F.to_date(col(ts))).cast("string"), 4, "0")


def year_month_label(ts: Column | str) -> Column:
    """Year and month as ``yyyy-MM`` text."""
    d = F.to_date(col(ts))
    return F.concat(
        F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0")
    )


def quarter_label(ts: Column | str) -> Column:
    """``Q1`` to ``Q4``; NULL stays NULL."""
    return F.concat(F.lit("Q"), F.quarter(F.to_date(col(ts))).cast("string"))
