"""Estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourglass.operators.filters import filter_date_range
from hourglass.plans import approx
from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.sources.exports import load_entries


def test_distinct_tasks_within_five_percent(spark, sf001):
    entries = load_entries(spark, sf001)
    got = {r["month_start"]: r for r in approx.approx_distinct_tasks_by_month(entries).collect()}
    exact = (entries.where(F.col("start_date").isNotNull() & F.col("description").isNotNull())
             .groupBy(F.trunc("start_date", "month").alias("m"))
             .agg(F.count_distinct("description").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["m"]]
        assert g["entries"] == r["n"]
        assert abs(g["distinct_tasks"] - r["d"]) <= 0.05 * r["d"]


def test_top_tasks_match_exact_totals(spark, sf001):
    entries = load_entries(spark, sf001)
    got = approx.approx_top_tasks(entries, AUDIT_START, AUDIT_END).collect()
    exact = (filter_date_range(entries, AUDIT_START, AUDIT_END)
             .where(F.col("description").isNotNull() & F.col("duration_s").isNotNull())
             .groupBy("description").agg((F.sum("duration_s") / 3600.0).alias("h")).collect())
    totals = {r["description"]: r["h"] for r in exact}
    ordered = sorted(totals.values(), reverse=True)
    h20 = ordered[19]
    names = {r["description"] for r in got}
    assert len(got) == 20 and sorted(r["rank"] for r in got) == list(range(1, 21))
    for r in got:
        assert abs(r["hours"] - totals[r["description"]]) <= 0.01 * totals[r["description"]]
        assert totals[r["description"]] >= 0.99 * h20
    for name, h in totals.items():
        if h > 1.01 * h20:
            assert name in names
