"""Row filters: date ranges, trailing years and missing values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date | Column


def as_date(value: DateLike) -> Column:
    """A date literal or column."""
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def filter_date_range(df: DataFrame, start: DateLike, end: DateLike, col: str = "start_date") -> DataFrame:
    """Keep rows whose ``col`` lies in [start, end], both ends inclusive.

    A null date never matches.  An entry belongs wholly to its start date, even
    when it runs past midnight or past the end of the range.
    """
    return df.where(F.col(col).between(as_date(start), as_date(end)))


def years_back(as_of: DateLike, years: int = 1) -> Column:
    """The same calendar day ``years`` years before ``as_of``; 29 February becomes 28 February."""
    return F.add_months(as_date(as_of), -12 * years)


def trailing_year(as_of: DateLike) -> tuple[Column, Column]:
    """The default audit range: one year ago through ``as_of``, inclusive."""
    return years_back(as_of, 1), as_date(as_of)


def filter_trailing_year(df: DataFrame, as_of: DateLike, col: str = "start_date") -> DataFrame:
    """Keep rows of the year ending on ``as_of``."""
    start, end = trailing_year(as_of)
    return filter_date_range(df, start, end, col)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def complete_cases(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return df.na.drop(how="any")
