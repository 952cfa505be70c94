"""Calendar-month buckets and each month's share of effort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.aggregates import lenient_sum, strict_sum
from hourglass.operators.joins import join_null_safe
from hourglass.operators.lumping import OTHER


def month_start(col: str = "start_date") -> Column:
    """First day of the month of ``col``."""
    return F.trunc(F.col(col), "month")


def month_label(col: str = "month_start") -> Column:
    """Unpadded ``yyyy-M`` label, such as ``2024-7``; it sorts on ``month_start``."""
    return F.date_format(F.col(col), "yyyy-M")


def rounded_text(c: Column) -> Column:
    """A number rounded half to even and written as an integer; ``NA`` if null."""
    return F.coalesce(F.bround(c, 0).cast("long").cast("string"), F.lit("NA"))


def monthly_shares(
    entries: DataFrame,
    part_cols: Sequence[str] = (),
    strict: bool = True,
    below_pct: float = 10,
    other: str = OTHER,
    duration: str = "duration_s",
) -> DataFrame:
    """Percentage of each month's seconds per (project, client).

    Pairs whose share is below ``below_pct`` get project and client both
    ``other`` and are summed into one row.  With ``strict`` one null duration
    makes its pair and its month null, and null shares are never folded;
    otherwise null durations are dropped first.

    The month totals are summed apart and joined back, so no task holds all
    pairs of a month.
    """
    base = entries.where(F.col("client").isNotNull() & F.col("project").isNotNull())
    if not strict:
        base = base.where(F.col(duration).isNotNull())
    base = base.withColumn("month_start", month_start())
    summed = strict_sum(duration) if strict else lenient_sum(duration)
    pairs = base.groupBy(*part_cols, "month_start", "project", "client").agg(summed.alias("seconds"))
    keys = [*part_cols, "month_start"]
    pairs = join_null_safe(pairs, pairs.groupBy(*keys).agg(strict_sum("seconds").alias("_total")), keys)
    pct = F.when(F.col("_total") != 0, F.col("seconds") * F.lit(100.0) / F.col("_total"))
    small = F.col("seconds") * F.lit(100) < F.lit(below_pct) * F.col("_total")
    folded = pairs.select(
        *part_cols,
        "month_start",
        F.when(small, F.lit(other)).otherwise(F.col("project")).alias("project"),
        F.when(small, F.lit(other)).otherwise(F.col("client")).alias("client"),
        pct.alias("pct"),
    )
    out = folded.groupBy(*part_cols, "month_start", "project", "client").agg(strict_sum("pct").alias("pct"))
    detail = F.concat(
        F.lit("Project: "), F.col("project"), F.lit("<br>Client: "), F.col("client"),
        F.lit("<br>Effort: "), rounded_text(F.col("pct")), F.lit("%"),
    )
    return out.select(
        *part_cols, "month_start", month_label().alias("year_month"), "project", "client", "pct",
        detail.alias("detail"),
    )
