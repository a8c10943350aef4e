"""Time parsing and calendar periods as column expressions.

Parsing is strict: an impossible date or hour gives NULL rather than rolling
over. Calendar periods are half-open [start, end) in UTC with labels such as
``2017-02-21``, ``2017-W08`` (ISO week-year and week), ``2017-02``,
``2017-Q1`` and ``2017``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("day", "week", "month", "quarter", "year")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: str | Column, formats: Sequence[str]) -> Column:
    """The first format that parses wins; NULL when none does."""
    text = _c(col).cast("string")
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])


def epoch_millis_or_formats(col: str | Column, formats: Sequence[str]) -> Column:
    """A number is epoch milliseconds; text is tried against ``formats`` in order."""
    text = _c(col).cast("string")
    as_long = text.try_cast("bigint")
    return F.when(as_long.isNotNull(), F.timestamp_millis(as_long)).otherwise(parse_timestamp(text, formats))


def sensor_timestamp(date_col: str | Column = "reading_date", time_col: str | Column = "reading_time") -> Column:
    """Reading time from ``M/d/yy`` and ``H:mm`` (two-digit years are 20yy), UTC."""
    return F.try_to_timestamp(F.concat_ws(" ", _c(date_col), _c(time_col)), F.lit("M/d/yy H:mm"))


def sensor_date(date_col: str | Column = "reading_date") -> Column:
    return F.try_to_date(_c(date_col), "M/d/yy")


def period_start(ts: str | Column, unit: str) -> Column:
    """First day of the period containing ``ts`` (weeks start on Monday)."""
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    return F.to_date(F.date_trunc(unit, _c(ts)))


def period_end(start: Column, unit: str) -> Column:
    """First day of the next period (exclusive end)."""
    if unit == "day":
        return F.date_add(start, 1)
    if unit == "week":
        return F.date_add(start, 7)
    months = {"month": 1, "quarter": 3, "year": 12}[unit]
    return F.add_months(start, months)


def period_label(start: Column, unit: str) -> Column:
    """Label of the period starting at ``start``."""
    if unit == "day":
        return F.date_format(start, "yyyy-MM-dd")
    if unit == "week":
        # ISO week-year and week number: the Thursday of the week decides the year.
        return F.format_string("%04d-W%02d", F.year(F.date_add(start, 3)), F.weekofyear(start))
    if unit == "month":
        return F.date_format(start, "yyyy-MM")
    if unit == "quarter":
        return F.format_string("%04d-Q%d", F.year(start), F.quarter(start))
    return F.date_format(start, "yyyy")


def month_label(col: str | Column) -> Column:
    return F.date_format(_c(col), "yyyy-MM")
