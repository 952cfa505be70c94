"""Stacking rows that share a bar into segments with bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.joins import join_null_safe
from hourglass.operators.scans import running


def stack_segments(df: DataFrame, bar_cols: Sequence[str], order_cols: Sequence[str], value: str) -> DataFrame:
    """Give each row its ``lower`` and ``upper`` bound in its bar and the ``bar_total``.

    Rows of a bar are ordered by ``order_cols``.  A null value makes its own
    bounds null and, as it leaves the bar's total unknown, the bar total too;
    rows after it in the bar also get null bounds.  A bar may have any number
    of rows: it is summed in ranges.
    """
    unknown = F.col(value).isNull().cast("long")
    stacked = running(df, bar_cols, order_cols, sums={"_below": F.col(value), "_unknown": unknown})
    totals = stacked.groupBy(*bar_cols).agg(F.when(F.count(F.lit(1)) == F.count(value), F.sum(value)).alias("bar_total"))
    known = (F.col("_unknown") == 0) & F.col(value).isNotNull()
    return join_null_safe(stacked, totals, bar_cols).select(
        *df.columns,
        F.when(known, F.col("_below")).alias("lower"),
        F.when(known, F.col("_below") + F.col(value)).alias("upper"),
        "bar_total",
    )
