"""Estimates for histories too large to count descriptions exactly.

Task descriptions are free text, up to thousands of characters, and nearly
every one is distinct.  Counting them exactly shuffles every distinct text.
These jobs keep the shuffle narrow instead:

* distinct tasks per month come from mergeable HLL sketches (Apache
  DataSketches), one small binary per month, which can also be stored and
  merged into quarters or years later;
* the top tasks are summed under a 96-bit digest of the text (two
  independent hashes), the top ``k`` digests are picked with a distributed
  top-k, and only those ``k`` texts are fetched back through a broadcast of
  at most ``k`` rows.  Hours are exact unless two texts share both hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.operators.filters import DateLike, filter_date_range
from hourglass.operators.periods import month_start
from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.sources.exports import load_entries

# log2 of the HLL sketch size: 2^14 buckets, about 0.8 % relative standard error.
SKETCH_LG_K = 14


def monthly_task_sketches(entries: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HLL sketch of distinct descriptions per month, with the exact entry count."""
    e = entries.where(F.col("start_date").isNotNull() & F.col("description").isNotNull())
    return e.withColumn("month_start", month_start()).groupBy("month_start").agg(
        F.hll_sketch_agg("description", lg_k).alias("sketch"), F.count(F.lit(1)).alias("entries"))


def approx_distinct_tasks_by_month(entries: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated number of different task descriptions per month."""
    return monthly_task_sketches(entries, lg_k).select(
        "month_start", F.hll_sketch_estimate("sketch").cast("long").alias("distinct_tasks"), "entries")


def approx_top_tasks(entries: DataFrame, start: DateLike, end: DateLike, k: int = 20) -> DataFrame:
    """The ``k`` task descriptions with the most hours in [start, end], with their rank."""
    e = filter_date_range(entries, start, end).where(
        F.col("description").isNotNull() & F.col("duration_s").isNotNull())
    e = e.select("description", "duration_s", F.xxhash64("description").alias("_h1"),
                 F.hash("description").alias("_h2"))
    sums = e.groupBy("_h1", "_h2").agg(F.sum("duration_s").alias("seconds"))
    top = sums.orderBy(F.col("seconds").desc(), "_h1", "_h2").limit(k)
    texts = (e.select("_h1", "_h2", "description")
             .join(F.broadcast(top.select("_h1", "_h2")), ["_h1", "_h2"])
             .groupBy("_h1", "_h2").agg(F.min("description").alias("description")))
    ranked = top.join(texts, ["_h1", "_h2"])
    # At most k rows remain, so one window over them is cheap.
    order = Window.orderBy(F.col("seconds").desc(), F.col("description"))
    return ranked.select(
        "description", (F.col("seconds") / F.lit(3600.0)).alias("hours"),
        F.row_number().over(order).cast("int").alias("rank"))


def approx_distinct_tasks_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct task descriptions of every month in the history."""
    return approx_distinct_tasks_by_month(load_entries(spark, tables_dir))


def approx_top_tasks_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """The twenty tasks with the most hours in the audit range."""
    return approx_top_tasks(load_entries(spark, tables_dir), start, end)
