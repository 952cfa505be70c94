"""Running totals and maxima over ordered rows, where no task holds a whole group.

The rows are range-partitioned by group and order, each range is scanned on
its own, and the ranges' results are carried forward over a table that has
one row per range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators.joins import join_null_safe
from hourglass.session import shared_folder

#: Columns that ``in_order`` adds.
RANGE, PLACE = "_range", "_place"


def in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` sorted by ``keys`` and ``order`` over all partitions, stored once in the shared folder.

    Adds ``_range``, the number of the row's partition, and ``_place``, which
    rises with the order and by one within a partition.  Rows of one group lie
    in as many partitions as they fill.  Rows that are equal in ``keys`` and
    ``order`` share a partition, so the order should tell rows apart.
    """
    shared_folder(df.sparkSession)
    by = [*keys, *order]
    ranged = df.repartitionByRange(*by).sortWithinPartitions(*by)
    return ranged.withColumns({RANGE: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}).checkpoint(eager=True)


def running(
    df: DataFrame, keys: Sequence[str], order: Sequence[str],
    sums: Mapping[str, Column] | None = None, maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums and maxima over the rows that come before each row in its group.

    ``sums`` and ``maxima`` map new column names to what they add up or
    compare.  The first row of a group has sums of 0 and null maxima; nulls are
    skipped.  Null keys form a group of their own.
    """
    values = {**(sums or {}), **(maxima or {})}
    combine = {name: F.sum if name in (sums or {}) else F.max for name in values}
    stored = in_order(df.withColumns({f"_of_{name}": value for name, value in values.items()}), keys, order)

    by_range = stored.groupBy(RANGE, *keys).agg(*[combine[n](f"_of_{n}").alias(f"_of_{n}") for n in values])
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = by_range.select(
        RANGE, *keys, F.count(F.lit(1)).over(earlier).alias("_ranges_before"),
        *[combine[n](f"_of_{n}").over(earlier).alias(f"_from_{n}") for n in values])
    # Only the first group of a range can have begun before it, so this has at most one row per range.
    carried = carried.where("_ranges_before > 0").hint("broadcast")

    above = Window.partitionBy(RANGE, *keys).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    within = stored.withColumns({f"_in_{n}": combine[n](f"_of_{n}").over(above) for n in values})
    joined = join_null_safe(within, carried, [RANGE, *keys], "left")

    def total(name: str) -> Column:
        if name in (sums or {}):
            return F.coalesce(f"_from_{name}", F.lit(0)) + F.coalesce(f"_in_{name}", F.lit(0))
        return F.greatest(f"_from_{name}", f"_in_{name}")

    return joined.select(*df.columns, *[total(n).alias(n) for n in values])
