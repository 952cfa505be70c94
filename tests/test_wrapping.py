"""Minimum-raggedness wrapping is optimal (brute force) and greedy wrapping packs first-fit."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hourglass.functions.labels import wrap_greedy
from hourglass.functions.wrapping import INF, line_costs, wrap_min_raggedness, wrap_words
from hourglass.plans.labels import wrap_labels


def _brute_force(words, width):
    n = len(words)
    cost = line_costs([len(w) for w in words], width)
    best = INF
    for mask in range(1 << (n - 1)):
        cuts = [i for i in range(n - 1) if mask >> i & 1]
        starts = [0] + [c + 1 for c in cuts]
        ends = cuts + [n - 1]
        best = min(best, sum(cost[s][e] for s, e in zip(starts, ends)))
    return best


def _greedy(words, width):
    lines, cur = [], ""
    for w in words:
        if cur and len(cur) + 1 + len(w) <= width:
            cur += " " + w
        else:
            if cur:
                lines.append(cur)
            cur = w
    return "\n".join(lines + [cur])


def test_dynamic_program_is_optimal():
    rng = random.Random(2)
    for _ in range(300):
        words = ["x" * rng.randint(1, 12) for _ in range(rng.randint(1, 8))]
        width = rng.randint(6, 20)
        lines, cost = wrap_words(words, width)
        assert " ".join(lines).split() == words
        assert cost == _brute_force(words, width)


def test_min_raggedness_differs_from_greedy():
    assert wrap_min_raggedness("aaa bb cc ddddd", 6) == "aaa\nbb cc\nddddd"
    assert _greedy("aaa bb cc ddddd".split(), 6) == "aaa bb\ncc\nddddd"


def test_greedy_regex_matches_first_fit(spark):
    rng = random.Random(4)
    names = [" ".join("w" * rng.randint(1, 18) for _ in range(rng.randint(1, 6))) for _ in range(200)]
    names += ["Harrowgate Longitudinal Cohort Consortium", "  Padded   name  with\tspaces "]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["w"] for r in df.select("name", wrap_greedy("name", 15).alias("w")).collect()}
    for n in names:
        assert got[n] == _greedy(n.split(), 15)


def test_wrap_labels_job_covers_distinct_names(spark, sf0001):
    from hourglass.sources.exports import load_entries

    entries = load_entries(spark, sf0001)
    out = wrap_labels(entries)
    n_clients = entries.where(F.col("client").isNotNull()).select("client").distinct().count()
    assert out.where(F.col("kind") == "client").count() == n_clients
    for r in out.collect():
        assert r["wrapped"] == wrap_min_raggedness(" ".join(r["name"].split()), r["width"])
