"""Ranked search against scoring every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from hourglass.llm import lexical_search


def scored(docs, queries, best):
    fold = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counted = [(i, fold(t)) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding, rows = Counter(t for _, c in counted for t in c), set()
    for item, text in queries:
        found = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // max(length, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, n in fold(text).items() if t in c)
            if score > 0 and i is not None:
                found.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:best], 1)}
    return rows


@pytest.fixture(params=[10_000, 50])
def batch_rows(spark, request):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


@pytest.mark.parametrize("per_pass", [10_000, 3])
def test_search_equals_scoring_every_document(spark, monkeypatch, batch_rows, per_pass):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", per_pass)
    chance = random.Random(1)
    word = lambda: chance.choice(["the", "The", "of", "É", "é", "x2", *[f"w{int(chance.paretovariate(0.4)) % 500}"] * 6])
    docs = [(i, ", ".join(word() for _ in range(chance.randrange(60)))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, "..."), (None, "w1 w2"), (2 ** 60 + 1, docs[0][1]), (704, "the w3 " * 5000)]
    queries = [(i, " ".join(word() for _ in range(chance.randrange(1, 12)))) for i in range(12)] + [(20, None), (21, "?"), (22, "unheard"), (None, "w1 w1 the")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, rank long")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.search(table, asked, best=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == scored(docs, queries, 7)


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
