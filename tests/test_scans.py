"""Running totals over ranges equal a plain window over each group."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourglass.operators.scans import PLACE, RANGE, in_order, running
from hourglass.operators.stacking import stack_segments


@pytest.fixture
def many_ranges(spark):
    """Keep Spark from joining small ranges into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _rows(spark, n=6000):
    """Half of the rows in one group, a null group, and null values."""
    i = F.col("id")
    key = F.when(i % 2 == 0, F.lit(7)).when(i % 5 == 0, F.lit(None)).otherwise(i % 400)
    return spark.range(n).select(key.alias("key"), (i * 7919 % n).alias("nth"), F.when(i % 11 > 0, i % 100).alias("value"))


def test_running_equals_a_window(many_ranges):
    df = _rows(many_ranges)
    before = Window.partitionBy("key").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.coalesce(F.sum("value").over(before), F.lit(0)).alias("total"), F.max("value").over(before).alias("most"))
    got = running(df, ["key"], ["nth"], sums={"total": F.col("value")}, maxima={"most": F.col("value")})
    assert got.columns == want.columns and got.count() == 6000
    assert got.exceptAll(want).count() == 0


def test_a_large_group_lies_in_several_ranges(many_ranges):
    stored = in_order(_rows(many_ranges), ["key"], ["nth"])
    assert stored.where("key = 7").select(RANGE).distinct().count() > 1
    rows = [(r.key is not None, r.key, r.nth) for r in stored.orderBy(PLACE).collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], r[1] or 0, r[2]))


def test_stacked_bars_with_an_unknown_value(many_ranges):
    df = many_ranges.createDataFrame(
        [("a", 1, 2.0), ("a", 2, None), ("a", 3, 4.0), ("b", 1, 1.0), ("b", 2, 3.0), (None, 1, 5.0)], "bar string, nth int, hours double")
    got = {(r.bar, r.nth): (r.lower, r.upper, r.bar_total) for r in stack_segments(df, ["bar"], ["nth"], "hours").collect()}
    assert got == {("a", 1): (0, 2, None), ("a", 2): (None, None, None), ("a", 3): (None, None, None),
                   ("b", 1): (0, 1, 4), ("b", 2): (1, 4, 4), (None, 1): (0, 5, 5)}


def test_no_rows(spark):
    assert running(_rows(spark, 0), ["key"], ["nth"], sums={"total": F.col("value")}).count() == 0
