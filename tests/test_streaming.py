"""Streaming jobs end equal to their batch counterparts, across restarts and late files."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from hourglass.functions.cells import parse_date_mdy
from hourglass.plans import monthly
from hourglass.sources.exports import load_entries
from hourglass.streaming import jobs
from hourglass.streaming.sources import EXPORT_LINES_SCHEMA


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def arrivals(spark, sf0001):
    """Whole export files in three groups, the last holding the oldest start dates (late data)."""
    root = tempfile.mkdtemp(prefix="hourglass-stream-test-")
    lines = spark.read.parquet(os.path.join(sf0001, "export_lines.parquet"))
    first = lines.groupBy("export_id").agg(F.min(parse_date_mdy("start_date")).alias("_k"))
    days = [r["_k"] for r in first.where(F.col("_k").isNotNull()).orderBy("_k").collect()]
    lo, hi = days[len(days) // 3], days[2 * len(days) // 3]
    group = F.when(F.col("_k").isNull() | (F.col("_k") < lo), 0).when(F.col("_k") < hi, 1).otherwise(2)
    ranked = lines.join(first, "export_id").withColumn("_g", group)
    groups = []
    for g in (2, 1, 0):
        out = os.path.join(root, f"g{g}")
        ranked.where(F.col("_g") == g).drop("_k", "_g").repartition(2, "export_id").write.parquet(out)
        groups.append(sorted(glob.glob(os.path.join(out, "*.parquet"))))
    landing = os.path.join(root, "landing")
    os.makedirs(landing)

    def deliver(files):
        for f in files:
            shutil.copy(f, os.path.join(landing, f"{uuid.uuid4().hex}.parquet"))

    return root, landing, groups, deliver


def _run_rounds(arrivals, start):
    root, landing, groups, deliver = arrivals
    for files in groups:
        deliver(files)
        start(landing).awaitTermination()
    # A restart with nothing new must not change the result.
    start(landing).awaitTermination()


def test_stream_ingest_equals_batch(spark, sf0001, arrivals):
    root = arrivals[0]
    table, ckpt = os.path.join(root, "entries"), os.path.join(root, "ckpt")
    _run_rounds(arrivals, lambda src: jobs.start_entry_ingest(spark, src, table, ckpt))
    _same(jobs.read_entry_table(spark, table), load_entries(spark, sf0001))


def test_stream_monthly_hours_equals_batch(spark, sf0001, arrivals):
    root = arrivals[0]
    result, ckpt = os.path.join(root, "monthly"), os.path.join(root, "ckpt")
    _run_rounds(arrivals, lambda src: jobs.start_monthly_hours(spark, src, result, ckpt))
    got = jobs.read_monthly_hours(spark, result)
    want = monthly.monthly_hours_by_client_job(spark, sf0001)
    _same(got.withColumn("hours", F.round("hours", 6)), want.withColumn("hours", F.round("hours", 6)))


def test_timeline_keeps_one_file_for_a_month(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    cells = {c.name: F.lit(None).cast("string").alias(c.name) for c in EXPORT_LINES_SCHEMA[2:]}
    cells |= {"start_date": F.lit("7/1/2024").alias("start_date"), "tags": F.lit("Analysis").alias("tags")}
    spark.range(8, numPartitions=8).select(F.col("id").alias("export_id"), F.lit(1).cast("long").alias("line_no"), *cells.values()).write.parquet(landing)
    jobs.start_timeline(spark, landing, state, str(tmp_path / "ckpt"), "2024-01-01", "2024-12-31").awaitTermination()
    assert len(glob.glob(f"{state}/entries/*/month=2024-07-01/*.parquet")) == 1
