"""Totals over a whole table or over partitions of it, as columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_of(df: DataFrame, col: str, part_cols: Sequence[str] = ()) -> Column:
    """Sum of ``col`` over ``part_cols`` partitions, or over the whole table.

    The whole-table total is a scalar subquery (one partial-then-final
    aggregate), never an unpartitioned window that would pull every row into
    one task.  Partition totals are windows, meant for already-aggregated rows.
    """
    if part_cols:
        return F.sum(col).over(Window.partitionBy(*part_cols))
    return df.select(F.sum(col)).scalar()


def count_where(df: DataFrame, cond: Column, part_cols: Sequence[str] = ()) -> Column:
    """Number of rows meeting ``cond`` per partition, or over the whole table."""
    flag = F.when(cond, 1).otherwise(0)
    if part_cols:
        return F.sum(flag).over(Window.partitionBy(*part_cols))
    return df.select(F.sum(flag)).scalar()
