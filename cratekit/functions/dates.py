"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order dates are written day.month.two-digit-year; the year means 20yy.
ORDER_DATE_PATTERN = "dd.MM.yy"
_ORDER_DATE_TEXT = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_order_date(text: Column) -> Column:
    """Exact ``dd.MM.yy`` text as a date in 2000-2099; anything else is null.

    Impossible dates such as ``31.02.23`` are null too. Never throws, whatever
    the session's ANSI setting.
    """
    return F.when(text.rlike(_ORDER_DATE_TEXT), F.try_to_date(text, ORDER_DATE_PATTERN))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def year_month(d: Column) -> Column:
    """``yyyy-MM`` text of a date; null stays null."""
    return F.date_format(d, "yyyy-MM")


def month_index(ym: Column) -> Column:
    """Months since year 0 for ``yyyy-MM`` text, so calendar months subtract."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def month_name(index: Column) -> Column:
    """``yyyy-MM`` text of a :func:`month_index`."""
    return F.format_string("%04d-%02d", F.floor((index - 1) / 12), F.pmod(index - 1, F.lit(12)) + 1)


def quarter_index(d: Column) -> Column:
    """Calendar quarters since year 0, so that quarters subtract."""
    return F.year(d) * 4 + F.quarter(d) - 1


def quarter_name(index: Column) -> Column:
    """Text such as ``2024-Q3`` for a :func:`quarter_index`."""
    return F.format_string("%04d-Q%d", F.floor(index / 4), F.pmod(index, F.lit(4)) + 1)


def monday_of(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(d, 7), "Mon")


def day_or_today(day=None) -> Column:
    """A literal date, or the current date when ``day`` is None."""
    return F.current_date() if day is None else F.lit(day)


def utc_timestamp(micros: int) -> Column:
    """A literal instant given as microseconds since the epoch."""
    return F.timestamp_micros(F.lit(micros))
