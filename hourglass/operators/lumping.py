"""Folding small categories into "Other" by their share of logged time.

A category keeps its own label only when its share of the total is strictly
above the threshold (3 % by default); exactly 3 % is folded.  Shares are
compared on whole seconds by cross-multiplying, ``100 * seconds > 3 * total``,
so the outcome never depends on floating-point summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators.totals import count_where, total_of

OTHER = "Other"


def is_large(seconds: Column, total: Column, percent: float = 3) -> Column:
    """True when ``seconds`` is strictly more than ``percent`` % of ``total``."""
    return seconds * F.lit(100) > F.lit(percent) * total


def fold_label(
    groups: DataFrame,
    key: str,
    seconds: str = "seconds",
    part_cols: Sequence[str] = (),
    percent: float = 3,
    keep_lone: bool = False,
    other: str = OTHER,
    label: str = "label",
) -> DataFrame:
    """Add ``label``: the key when its group is large, else ``other``.

    ``groups`` holds one row per (partition, key) with its seconds.  With
    ``keep_lone`` a single small category keeps its name (the older folding
    rule); two or more small ones are all folded.
    """
    total = total_of(groups, seconds, part_cols)
    large = is_large(F.col(seconds), total, percent)
    folded = ~large
    if keep_lone:
        n_small = count_where(groups, ~is_large(F.col(seconds), total, percent), part_cols)
        folded = folded & (n_small > 1)
    return groups.withColumn(label, F.when(folded, F.lit(other)).otherwise(F.col(key)))


def lump_entries(
    entries: DataFrame,
    key: str,
    percent: float = 3,
    other: str = OTHER,
    duration: str = "duration_s",
) -> DataFrame:
    """Label every entry with its category or ``other``, keeping entry rows.

    Entries with a null duration or key are dropped first.  Category weights
    come from a partial-then-final aggregate.  Only large categories are looked
    up, at most ``100 / percent`` of them, so they are sent to every task and
    the entries are never shuffled.
    """
    base = entries.where(F.col(duration).isNotNull() & F.col(key).isNotNull())
    weights = base.groupBy(key).agg(F.sum(duration).alias("_w"))
    large = weights.where(is_large(F.col("_w"), total_of(weights, "_w"), percent)).select(key, F.col(key).alias("label"))
    bounded = F.broadcast(large) if percent >= 0.1 else large
    return base.join(bounded, key, "left").withColumn("label", F.coalesce("label", F.lit(other)))


def effort_shares(
    entries: DataFrame,
    key: str,
    part_cols: Sequence[str] = (),
    percent: float = 3,
    keep_lone: bool = False,
    other: str = OTHER,
    duration: str = "duration_s",
) -> DataFrame:
    """Hours and rounded share per folded label (the donut charts).

    Drops entries with a null duration or key (they stay out of the total),
    folds small keys into ``other``, and gives per label: exact ``hours``,
    ``hours_rounded`` (halves to even) and ``pct``, the label's share of the
    rounded hours, null when they sum to 0.
    """
    base = entries.where(F.col(duration).isNotNull() & F.col(key).isNotNull())
    groups = base.groupBy(*part_cols, key).agg(F.sum(duration).alias("seconds"))
    labelled = fold_label(groups, key, "seconds", part_cols, percent, keep_lone, other)
    out = labelled.groupBy(*part_cols, "label").agg(F.sum("seconds").alias("seconds"))
    out = out.select(
        *part_cols,
        "label",
        (F.col("seconds") / F.lit(3600.0)).alias("hours"),
        F.bround(F.col("seconds") / F.lit(3600.0), 0).alias("hours_rounded"),
    )
    # At most 100 / percent labels plus "Other" remain per partition, so one
    # window over them is cheap and avoids recomputing the pipeline for a total.
    total = F.sum("hours_rounded").over(Window.partitionBy(*part_cols))
    return out.withColumn("pct", F.try_divide(F.col("hours_rounded") * 100, total))
