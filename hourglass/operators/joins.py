"""Join helpers for keys that may be null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Null client or project names are real groups in the reports, so joins
    that re-attach per-group values must treat null as a value.  Spark plans
    ``<=>`` keys as ordinary hash keys, so this stays a hash or sort-merge join.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def null_safe_key(c: str) -> "F.Column":
    """A never-null string that is equal exactly when two values are equal or both null.

    Used as a partitioning and join key for nullable grouping columns, so that
    a window and a later equi-join on the same keys share one partitioning
    instead of shuffling again.
    """
    col = F.col(c)
    return F.when(col.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), col.cast("string")))
