"""Descriptions of the same work share a task; the descriptions are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hourglass.plans import tasks

SAME_WORK = [
    ["Fit survival model", "survival model - fit", "Fitting the survival model (week 12)", "Fit survvial model v3", "Fit surviva lmodel", "Survival model, site 7"],
    ["Write rebuttal", "rebuttal: write", "Writing rebuttal #44", "WRITE  REBUTTAL"],
    ["Plot follow-up times", "follow-up times: plots", "Plto follow-up times"],
    ["Book trains and hotel", "trains and hotel: book v2"],
    ["打ち合わせ", "打ち合わせ (week 3)"],
    ["Tidy visit records"], ["Write introduction"], ["Plot missing values"], ["12"], ["?!"], [""],
]
FILLER = ["Fit ridge curve", "Fit weights", "Write minutes", "Write letter", "Write abstract", "Plot residuals", "Plot dropout", "Book room", "Book flights"]


@pytest.fixture(scope="module")
def entries(spark):
    day, rows = dt.date(2024, 8, 1), []
    for group in [*SAME_WORK, *[[f] for f in FILLER]]:
        for nth, text in enumerate(group):
            rows += [(text, 36000, day)] * (30 if nth == 0 else 1)
    rows += [(None, 36000, day), ("Write rebuttal", None, day)]
    return spark.createDataFrame(rows, "description string, duration_s long, start_date date")


def test_wordings_of_one_task_share_a_group(entries):
    found = tasks.similar_tasks(entries).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.task].add(r.description)
    assert {g[0]: set(g) for g in [*SAME_WORK, *[[f] for f in FILLER]]} == dict(groups)
    rebuttal = next(r for r in found if r.description == "Write rebuttal")
    assert (rebuttal.entries, rebuttal.seconds) == (31, 30 * 36000)


def test_shares_count_all_wordings(entries):
    found = {r.label: r for r in tasks.effort_by_similar_task(entries, "2024-07-01", "2025-07-01").collect()}
    total = sum(30 + len(g) - 1 for g in [*SAME_WORK, *[[f] for f in FILLER]])
    assert found["Fit survival model"].pct == pytest.approx(100 * 35 / total, abs=0.5)
    assert "Fit survvial model v3" not in found


def test_long_texts_and_no_entries(spark, entries):
    long_text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(3000))
    rows = spark.createDataFrame([(long_text, 1), (long_text + " v7", 1), ("x", None)], "description string, duration_s long")
    assert len({r.task for r in tasks.similar_tasks(rows).collect()}) == 2
    assert tasks.similar_tasks(entries.limit(0)).count() == 0


def test_long_texts_are_filed_by_digests(spark):
    weighted = F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.struct((i / 500).alias("weight"), F.concat(F.lit("word"), i.cast("string")).alias("word")))
    filed = spark.range(1).select(F.explode(tasks.cores(weighted)).alias("core"))
    assert filed.select(F.count_distinct("core"), F.max(F.length(F.col("core").cast("string"))) <= 20).first() == (22, True)
