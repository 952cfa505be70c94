"""Grouped sums of durations and leaders with ties.

Durations are added as whole seconds, never as floating-point hours, so
totals do not depend on partitioning and ties and thresholds compare exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strict_sum(col: str = "duration_s") -> Column:
    """Sum that is null as soon as one input is null (an aggregate expression)."""
    return F.when(F.count(F.lit(1)) == F.count(col), F.sum(col))


def lenient_sum(col: str = "duration_s") -> Column:
    """Sum that skips nulls; a group of only nulls sums to 0."""
    return F.coalesce(F.sum(col), F.lit(0).cast("long"))


def sum_seconds_strict(df: DataFrame, keys: Sequence[str], col: str = "duration_s") -> DataFrame:
    """Seconds per group, null when any entry of the group has a null duration.

    A null key is a group of its own.
    """
    return df.groupBy(*keys).agg(strict_sum(col).alias("seconds"))


def sum_seconds(df: DataFrame, keys: Sequence[str], col: str = "duration_s") -> DataFrame:
    """Seconds per group skipping null durations (0 when all are null)."""
    return df.groupBy(*keys).agg(lenient_sum(col).alias("seconds"))


def top_with_ties(groups: DataFrame, measure: str = "seconds", void_on_null: bool = True) -> DataFrame:
    """Every row whose ``measure`` equals the maximum.

    With ``void_on_null`` a single null measure empties the result, as a
    maximum over a null is null.  The maximum and the null count come from one
    scalar subquery (a partial-then-final aggregate), so the rows are filtered
    where they lie, without a join or a single-partition window.
    """
    stats = groups.select(F.struct(
        F.max(measure).alias("best"),
        (F.count(F.lit(1)) - F.count(measure)).alias("nulls"),
    )).scalar()
    keep = F.col(measure) == stats.getField("best")
    if void_on_null:
        keep = keep & (stats.getField("nulls") == 0)
    return groups.where(keep)


def top_with_ties_by(groups: DataFrame, part_cols: Sequence[str], measure: str = "seconds") -> DataFrame:
    """Per partition, every row whose ``measure`` equals that partition's maximum.

    The maxima are a partial-then-final aggregate with one row per partition,
    joined back on (partition, measure): no partition is ever sorted or held
    by one task, however many groups it has.
    """
    best = groups.groupBy(*part_cols).agg(F.max(measure).alias(measure))
    return groups.join(best, [*part_cols, measure], "inner")


def with_hours(df: DataFrame, seconds: str = "seconds", name: str = "hours") -> DataFrame:
    """Add decimal hours from whole seconds."""
    return df.withColumn(name, F.col(seconds) / F.lit(3600.0))
