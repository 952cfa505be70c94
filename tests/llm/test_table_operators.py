"""Operators that compare documents: duplicates, benchmark passages, mixing, shards, and the pipeline."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hourglass.llm import components, decontamination, exact_duplicates, mixing, near_duplicates, sharding

DOCS = "doc_id long, text string, lang string, source string, n_chars long, words string, component string, tokens string, key string"


def table(spark, texts, sources=None):
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, None, s, 0, "x", "x", "x", "x") for (i, t), s in zip(texts, sources)], DOCS)


def prose(seed: int, words: int) -> str:
    """Words made up for the test."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefgh") for _ in range(4)) for _ in range(words))


@pytest.mark.parametrize("id_bits", [64, 2])  # with 2 bits, many chunks share an identifier
def test_exact_duplicates_equal_brute_force(spark, id_bits):
    long_text = prose(1, 4000)
    texts = [(1, "Same"), (2, "sAME"), (3, "same "), (4, None), (5, ""), (6, long_text), (7, long_text.upper()), (8, long_text + "x"),
             (9, "É"), (10, "é"), (10, "é"), (None, "alone")] + [(20 + i, prose(i, 900)) for i in range(12)]
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = defaultdict(list)
    for i, t in texts:
        groups[lower(t)].append(i)
    want = Counter()
    for i, t in texts:
        group = groups[lower(t)]
        keep = max((x for x in group if x is not None), default=None)
        want[i, keep, len(group), i == keep, hashlib.sha256(lower(t).encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_duplicates.exact_duplicates(table(spark, texts), id_bits).collect())) == want


def near_classes(texts: dict[int, str]) -> dict[int, int]:
    """Smallest id reachable over similar pairs, by comparing all."""
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    found = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_near_duplicates_equal_brute_force(spark):
    chance, texts = random.Random(2), {}
    for group in range(12):
        base = prose(group, 200).split()
        for copy in range(1 + group):  # a star: copies are like their original and less like each other
            words = list(base)
            for _ in range(5 * bool(copy)):
                words[chance.randrange(200)] = "new" + str(chance.random())
            texts[100 * group + copy] = " ".join(words)
    texts |= {5000: "a b", 5001: "A  b", 5002: "a b c", 5003: "", 5004: " \n", 5005: "x " * 5, 5006: "x " * 9}
    rows = near_duplicates.near_duplicates(table(spark, [*texts.items(), (5007, None), (None, "a b")])).collect()
    assert len(rows) == len(texts) + 2
    found = {r.doc_id: r.component_id for r in rows}
    assert {i: found[i] for i in texts} == near_classes(texts)
    assert found[None] is None and found[5007] == 5007
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_beyond_the_neighbours(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 0)
    chance, base = random.Random(3), prose(1, 200).split()
    texts = {0: " ".join(base), 1000: prose(2, 200)}
    for copy in range(1, 300):  # like the original and less like each other
        words = list(base)
        for at in range(chance.randrange(20), 200, 40):
            words[at] = f"new{copy}-{at}"
        texts[copy] = " ".join(words)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts.items())).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 1000: 1000}


def test_heavily_edited_copies_are_left_out_before_they_are_paired(spark, monkeypatch):
    base, texts = prose(1, 200).split(), {}
    for copy in range(60):  # too different from each other, with over a seventh of the shingles their own
        words = list(base)
        for at in range(10 + copy % 15, 185, 25):
            words[at] = f"new{copy}-{at}"
        texts[copy] = " ".join(words)
    sketches = near_duplicates.materialized(near_duplicates.sketched(table(spark, texts.items())))
    stored, store = [], near_duplicates.materialized
    monkeypatch.setattr(near_duplicates, "materialized", lambda rows: stored.append(store(rows)) or stored[-1])
    assert near_duplicates.crossing_pairs(sketches, sketches.withColumn("component", F.col("doc_id"))).count() == 0
    assert stored[-1].count() == 0


def test_near_duplicates_send_only_shared_passages_and_classes_to_every_task(spark, monkeypatch):
    sent, send = [], near_duplicates.to_every_task
    monkeypatch.setattr(near_duplicates, "to_every_task", lambda small: sent.append(small.count()) or send(small))
    monkeypatch.setattr(near_duplicates, "MOST_FREQUENT", 50)
    texts = {i: prose(i, 100) for i in range(150)} | {1000 + i: prose(i, 100) + " end" for i in range(20)}
    docs = table(spark, texts.items())
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: i % 1000 for i in texts}
    assert max(sent) < 100 and len(near_duplicates.frequent_shingles(docs)[0]) == 50


def test_components_of_a_long_chain(spark):
    ids = list(range(60))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r.id: r.component for r in components.connected_components(links).collect()} == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("links_per_task, most_steps", [(1000, 1), (40, 30)])  # in one task, and in tasks that each see a part of the links
def test_components_take_few_steps_where_one_task_can_hold_the_links(spark, monkeypatch, links_per_task, most_steps):
    steps, store = [], components.materialized
    monkeypatch.setattr(components, "materialized", lambda rows: steps.append(1) or store(rows))
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task, raising=False)
    ids = list(range(200))
    random.Random(4).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), *((1000 + i, 1000) for i in range(50))], "a long, b long")
    found = components.connected_components(links).collect()
    assert sorted((r.id, r.component) for r in found) == [*((i, 0) for i in range(200)), *((1000 + i, 1000) for i in range(50))]
    assert len(steps) <= most_steps


@pytest.mark.parametrize("per_pass", [1000, 7])
def test_benchmark_passages_equal_brute_force(spark, per_pass):
    items = [(1, prose(1, 25)), (10, prose(2, 10)), (2, "Tiny, item"), (3, None), (4, "..."), (5, prose(1, 25)), (None, prose(3, 12))]
    texts = [(1, prose(9, 30) + "; " + items[0][1].upper() + "! " + prose(8, 5)), (2, items[1][1]), (3, "a tiny ITEM tiny item"), (4, None), (5, ""),
             (6, " ".join(items[0][1].split()[:9])), (7, prose(7, 50)), (8, items[6][1]), (None, items[1][1]), (2, items[1][1])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want = set()
    for i, t in texts:
        w, hit, ids = words(t), set(), set()
        for item, passage in items:
            p = words(passage)
            for window in [p[k:k + 10] for k in range(max(1, len(p) - 9))] if p else []:
                for k in range(len(w) - len(window) + 1):
                    if w[k:k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        ids |= {str(item)} - {"None"}
        want.add((i, len(w), len(hit), tuple(sorted(ids)), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(table(spark, texts), benchmark, windows_per_pass=per_pass).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found} == want
    assert not any(r.contaminated for r in decontamination.contamination(table(spark, texts), benchmark.limit(0)).collect())


def test_shards_are_near_equal_and_gapless(spark):
    texts = [(i, prose(i, 20 + i % 50)) for i in range(1500)] + [(i, "copy " * 40) for i in range(1500, 2300)] + [(None, None), (None, ""), (3, prose(3, 23))]
    rows = sharding.shard_plan(table(spark, texts), shards=8).collect()
    assert len(rows) == len(texts)
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sizes) == 8 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_plan(table(spark, texts).limit(0)).count() == 0


def test_exponent_meets_repetition_limit_and_entropy():
    tokens = {"big": 900.0, "small": 90.0, "tiny": 10.0, "none": 0.0}
    passes = mixing.passes_by_source(tokens, max_repeats=3)
    assert passes["big"] == pytest.approx(1) and passes["tiny"] == pytest.approx(3, rel=1e-6) and 1 < passes["small"] < 3
    passes = mixing.passes_by_source(tokens, target_entropy=0.8, max_repeats=1000)
    mixture = {s: tokens[s] * p for s, p in passes.items()}
    assert mixing.entropy({s: n / sum(mixture.values()) for s, n in mixture.items()}) == pytest.approx(0.8, abs=1e-6)


def test_mixing_repeats_small_sources_within_budget(spark):
    texts = [(i, prose(i, 30)) for i in range(600)]
    sources = ["big" if i < 500 else None if i < 560 else "" for i in range(600)]
    docs = table(spark, texts, sources)
    rows = mixing.mix_sources(docs, max_repeats=1.5)
    assert rows.columns == [*docs.columns, "mix_pass"]
    passes = Counter(r.source for r in rows.collect())
    assert passes["big"] == 500 and passes[""] == pytest.approx(60, abs=2) and 60 < passes[None] <= 90
    assert mixing.mix_sources(docs.limit(0)).count() == 0
