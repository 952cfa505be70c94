"""Near duplicates by an LSH forest of MinHash signatures and an exact join.

Every document's word shingles give a MinHash signature.  The forest holds
several orders of the documents, each sorted by another part of the signature,
so that in each order similar documents stand side by side.  The neighbours
with the longest common prefix are the candidates: where few documents share
a prefix it may be one value long, and in a crowded region it is as long as it
takes.  Candidates are confirmed on their full shingle sets.

The forest unites large groups cheaply but sees only neighbours.  A
prefix-filtered join then finds every similar pair that it left in different
classes: two sets that share enough also share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import hash_fraction, materialized, packed, ship_with_tasks, to_every_task
from hourglass.llm.components import connected_components
from hourglass.sources.tables import read_table

SHINGLE_WORDS = 5
#: Two documents are near duplicates if they share this much of their united shingles, in percent.
MIN_PERCENT = 75
#: Sorted orders of the forest, and signature values in each order's key.
ORDERS, DEPTH = 12, 8
#: Neighbours on either side that are candidates in each order.
NEIGHBOURS = 16
#: Candidates whose signatures agree less are let go: over four standard errors below MIN_PERCENT.
MIN_AGREEMENT = 0.55
#: The exact join leaves out pairs whose signatures agree less.  A pair that is similar enough does so with a chance below
#: 1 in 10^11, so this costs no link, like the chance that two shingles share a hash.
POSSIBLE_AGREEMENT = 0.4
#: Shingle sets that a task keeps while it confirms pairs.
REMEMBERED_SETS = 2_000
#: About so many documents tell which shingles are frequent; this changes the cost of the exact join, not its result.
SAMPLE_DOCS = 10_000
#: So many of the most frequent shingles are known to every task; the others count as equally rare.
MOST_FREQUENT = 300_000
#: The forest's rounds go on while one adds more than this share of all links; the exact join settles the rest.
MIN_GROWTH = 0.01


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; a shorter text is one shingle.

    Words lie between ASCII white space, with A-Z in lower case: what
    ``bytes.lower`` and ``bytes.split`` do to the UTF-8 text.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode("utf-8", "surrogatepass").lower().split()), dtype=np.uint64)
    if len(hashes) < words:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())] if len(hashes) else [], dtype=np.uint64)
    rows = np.lib.stride_tricks.sliding_window_view(hashes, words)
    factors = np.random.default_rng(5).integers(1, 2**63, size=words, dtype=np.uint64) | np.uint64(1)
    mixed = rows @ factors
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """ORDERS * DEPTH MinHash values (the high half of 64 bits) of a set that isn't empty."""
    factors = np.random.default_rng(7).integers(1, 2**63, size=ORDERS * DEPTH, dtype=np.uint64) | np.uint64(1)
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(lowest, (shingles[None, i:i + 4096] * factors[:, None]).min(axis=1), out=lowest)
    return (lowest >> np.uint64(32)).astype(">u4")


def shares_enough(left: np.ndarray, right: np.ndarray, min_percent: int = MIN_PERCENT) -> bool:
    """Whether two shingle sets share at least ``min_percent`` of their union."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= min_percent * (len(left) + len(right) - both) > 0


def sketched(docs: DataFrame) -> DataFrame:
    """Every document's number of shingles, digest of its set, signature and rarest shingles, from one pass over the texts.

    doc_id travels as text, since a null beside it would turn pandas' numbers into rounded ones.
    """
    frequent, counts = frequent_shingles(docs)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text)
                values = signature(shingles) if len(shingles) else np.empty(0, dtype=">u4")
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), values.tobytes(), values.astype(np.uint8).tobytes(),
                             rarest(shingles, frequent, counts).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "signature", "low_bytes", "rarest"])

    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        sketch, "doc_id string, n_shingles long, set_key binary, signature binary, low_bytes binary, rarest array<long>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Iterator[tuple[np.ndarray, ...]]]]:
    """Each batch of a sorted partition with its candidates: places i and j of rows of different classes, and their agreement."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        yield batch, _within(batch, 0 if rest is None else len(rest))
        rest = batch.tail(NEIGHBOURS)


def _within(batch: pd.DataFrame, old: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Candidates in one batch, without those among its first ``old`` rows."""
    tree, component = batch["tree"].to_numpy(), batch["component"].to_numpy()
    head = np.frombuffer(b"".join(x[:4] for x in batch["key"]), dtype=">u4")
    low = np.frombuffer(b"".join(batch["low_bytes"]), dtype=np.uint8).reshape(len(batch), -1)
    for step in range(1, NEIGHBOURS + 1):
        near = np.flatnonzero((head[step:] == head[:-step]) & (tree[step:] == tree[:-step]) & (component[step:] != component[:-step]))
        near = near[near + step >= old]
        if len(near):
            agreement = (low[near] == low[near + step]).mean(axis=1)
            near, agreement = near[agreement >= MIN_AGREEMENT], agreement[agreement >= MIN_AGREEMENT]
            yield near, near + step, agreement


def _best_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every row with candidates, the closest one, and the hub with the most links among their classes."""
    for batch, found in _neighbours(batches):
        ids, hubs, links = (batch[c].to_numpy() for c in ("doc_id", "hub", "links"))
        agreement, closest = np.zeros(len(ids)), np.zeros(len(ids), dtype=np.int64)
        most, hub = np.full(len(ids), -1, dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
        for left, right, agree in found:
            for i, j in ((left, right), (right, left)):
                closer = agree > agreement[i]
                agreement[i[closer]], closest[i[closer]] = agree[closer], ids[j[closer]]
                larger = (links[j] > most[i]) | ((links[j] == most[i]) & (hubs[j] < hub[i]))
                most[i[larger]], hub[i[larger]] = links[j[larger]], hubs[j[larger]]
        best = pd.DataFrame({"component": batch["component"], "id": ids, "agreement": agreement, "closest": closest, "links": most, "hub": hub})
        yield best[most >= 0]


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[int, np.ndarray] = {}

    def shingles(doc_id: int, text: str) -> np.ndarray:
        """The document's set, which its next pairs need again."""
        if doc_id not in known:
            if len(known) >= REMEMBERED_SETS:
                known.clear()
            known[doc_id] = shingle_set(text)
        return known[doc_id]

    for batch in batches:
        keep = [shares_enough(shingles(a, x), shingles(b, y)) for a, b, x, y in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"])]
        yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]


def forest(members: DataFrame) -> DataFrame:
    """The forest's orders of ``members``, each sorted by its own part of the signature."""
    width = 4 * DEPTH
    orders = members.select("*", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree")) \
        .select("tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("key"), "low_bytes", "doc_id", "component", "hub", "links")
    # Ranges, not hashes: a crowded region spreads over tasks. A pair cut apart in one order meets in the others.
    return orders.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")


def best_pairs(members: DataFrame) -> DataFrame:
    """At most two candidates (a, b) of every class: its closest, and the hub of the best-linked class next to it."""
    best = forest(members).mapInPandas(_best_neighbours, "component long, id long, agreement double, closest long, links long, hub long")
    picked = best.groupBy("component").agg(
        F.max(F.struct("agreement", "id", F.col("closest").alias("other"))).alias("near"),
        F.max(F.struct("links", (-F.col("hub")).alias("order"), "id", F.col("hub").alias("other"))).alias("large"))
    pairs = picked.select(F.explode(F.array(*[F.struct(f"{c}.id", f"{c}.other") for c in ("near", "large")])).alias("p"))
    return pairs.select(F.least("p.id", "p.other").alias("a"), F.greatest("p.id", "p.other").alias("b")).distinct()


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most documents of a sample have, in order, and how many have them."""
    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"shingle": np.concatenate([shingle_set(t) for t in batch["text"]] or [[]]).astype(np.uint64).view(np.int64)})

    sample = docs.where(hash_fraction(F.col("doc_id")) < SAMPLE_DOCS / max(docs.count(), 1)).select("text")
    found = sample.mapInPandas(shingles, "shingle long").groupBy("shingle").count().where("count > 1") \
        .orderBy(F.desc("count"), "shingle").limit(MOST_FREQUENT).toPandas()
    order = np.argsort(found["shingle"].to_numpy().view(np.uint64))
    return found["shingle"].to_numpy().view(np.uint64)[order], found["count"].to_numpy()[order]


def rarest(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """So many of the rarest shingles that any set similar enough has one of them among its own rarest.

    They come as ascending numbers, whose order is the same for all documents: the upper bits tell how frequent a shingle is.
    """
    often = np.zeros(len(shingles), dtype=np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        often = np.where(frequent[at] == shingles, counts[at], 0)
    magnitude = np.frexp(often)[1].astype(np.uint64)  # at most 5 bits, since a sample has few documents
    shared = -(-MIN_PERCENT * len(shingles) // 100)
    return np.sort((magnitude << np.uint64(58)) | (shingles >> np.uint64(6)))[:len(shingles) - shared + 1]


def rare_places(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """The rarest shingles of every document of ``sets``: doc_id, component, n (size of its set), shingle and its place among them.

    Most documents are a class of their own, so only the others' classes are
    joined to the sketches, along with the copies that ``sets`` leaves out.
    """
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = linkable.select("doc_id", F.lit(None).cast("long").alias("joined")).join(sets, "doc_id", "left_anti")
    moved = sets.where("component <> doc_id").select("doc_id", F.col("component").alias("joined")).union(copies).distinct()
    moved = materialized(moved.withColumn("moved", F.lit(True)))
    held = linkable.join(to_every_task(moved), "doc_id", "left").where("moved is null or joined is not null")
    return held.select("doc_id", F.coalesce("joined", "doc_id").alias("component"), F.col("n_shingles").alias("n"), F.posexplode("rarest").alias("place", "shingle"))


def shared_passages(places: DataFrame) -> DataFrame:
    """Shingles that documents of several classes have, the rarest of all that stand in the same documents.

    A passage that documents share has many shingles; one of them is enough to
    pair the documents.  Sums over the documents tell whether they are the same.
    """
    low_half, hashed = F.lit((1 << 32) - 1), F.xxhash64("doc_id")
    holders = [F.count("*"), F.min("component"), F.max("component"), F.sum(F.shiftright(hashed, 32)), F.sum(hashed.bitwiseAND(low_half)),
               F.sum(F.col("doc_id").bitwiseAND(low_half))]
    names = ["documents", "low", "high", "upper_sum", "lower_sum", "id_sum"]
    # Most shingles stand in one document, so summing before the shuffle would only make its rows wider.
    by_shingle = places.select("shingle", "doc_id", "component").repartition("shingle")
    found = by_shingle.groupBy("shingle").agg(*[h.alias(n) for h, n in zip(holders, names)]).where("low < high")
    return found.groupBy(*names).agg(F.min("shingle").alias("shingle")).select("shingle")


def _early_enough(place: Column, n: Column, other_n: Column) -> Column:
    """Whether a document of ``n`` shingles can be similar to one of ``other_n`` if ``place`` of its shingles come before the first common one."""
    return (100 + MIN_PERCENT) * (n - place) >= MIN_PERCENT * (n + other_n)


def crossing_pairs(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``sets`` in different classes that can still be similar by their sizes and the rarest shingles they share.

    What stands before the first common shingle, in the order of all shingles, is in one document only.  A heavily edited
    copy has many such shingles of its own, so it is left out before it meets the other copies of its group.
    """
    places = rare_places(sketches, sets)
    passages = materialized(shared_passages(places))
    places = materialized(places.join(to_every_task(passages), "shingle"))
    smallest = places.groupBy("shingle").agg(F.min("n").alias("smallest"))
    least = F.greatest("smallest", F.ceil(MIN_PERCENT * F.col("n") / 100))
    places = materialized(places.join(smallest, "shingle").where(_early_enough(F.col("place"), F.col("n"), least)).drop("smallest"))
    # One side leaves out each shingle's largest class, so that its documents aren't paired among themselves.
    largest = places.groupBy("shingle", "component").count().groupBy("shingle").agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    places = places.join(largest, "shingle")
    others = places.where("component <> largest") \
        .select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "component", "n", "place")])
    once = (F.col("component") == F.col("largest")) | (F.col("doc_id") < F.col("other_doc_id"))
    alike = (F.col("component") != F.col("other_component")) & (100 * F.least("n", "other_n") >= MIN_PERCENT * F.greatest("n", "other_n"))
    early = _early_enough(F.col("place"), F.col("n"), F.col("other_n")) & _early_enough(F.col("other_place"), F.col("other_n"), F.col("n"))
    return places.join(others, "shingle").where(once & alike & early) \
        .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def _possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c]), dtype=np.uint8).reshape(len(batch), ORDERS * DEPTH) for c in ("low_a", "low_b"))
        yield batch.loc[(a == b).mean(axis=1) >= POSSIBLE_AGREEMENT, ["a", "b"]]


def possible_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that their signatures don't rule out, before any text is moved; most others share a passage only."""
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("low_bytes").alias(f"low_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "low_a", "low_b").mapInPandas(_possible, "a long, b long")


def confirmed_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    few = to_every_task(pairs)
    side = lambda c: docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")).join(few, c)
    return side("a").join(side("b"), ["a", "b"]).select("a", "b", "text_a", "text_b").mapInPandas(_confirm, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of documents connected by near-duplicate links.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored.
    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id of the class) and kept (that document itself).  Documents
    without words are linked with nothing, and neither is a row without
    doc_id, whose component_id is null and which is kept.  Rows that repeat a
    doc_id are one document.

    Equal shingle sets are one class from the start, and the forest holds one
    document of each.  Each round tries at most two candidates of every class:
    the closest one, and the best-linked document of the classes next to it,
    the likely original of a group of edited copies.  Such a group grows from
    round to round, until a round adds hardly any link.  Then all pairs of different
    classes that can still be similar are tried.
    """
    ship_with_tasks(__name__)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialized(sketched(docs))
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = materialized(linkable.groupBy("set_key", "signature", "low_bytes").agg(F.min("doc_id").alias("doc_id")))
    alone = sets.select("*", *[F.col("doc_id").alias(c) for c in ("component", "hub")], F.lit(0).cast("long").alias("links"))
    tried = _stored_pairs(best_pairs(alone))
    links = _stored_pairs(confirmed_links(docs, tried))
    # A document without a neighbour by now never gets one, so the later rounds sort only the others.
    crowded = sets.join(tried.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    added = links
    while added.count() > MIN_GROWTH * links.count():
        pairs = _stored_pairs(best_pairs(_with_classes(crowded, links)).join(tried, ["a", "b"], "left_anti"))
        added = _stored_pairs(confirmed_links(docs, pairs))
        links, tried = links.union(added), tried.union(pairs)
    pairs = _stored_pairs(crossing_pairs(sketches, _with_classes(sets, links)).join(tried, ["a", "b"], "left_anti"))
    pairs = _stored_pairs(possible_pairs(pairs, sets))
    classes = connected_components(links.union(_stored_pairs(confirmed_links(docs, pairs)))).withColumnRenamed("id", "first_id")

    first = sets.select("set_key", F.col("doc_id").alias("first_id"))
    return sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")) \
        .join(first, "set_key", "left").join(classes, "first_id", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _stored_pairs(pairs: DataFrame) -> DataFrame:
    """``pairs``, written once and read in as few tasks as they need."""
    stored = materialized(pairs)
    return packed(stored, stored.count())


def _with_classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add each document's class so far, and the class's document with the most links (``hub``, ``links``)."""
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").count()
    classes = connected_components(links)
    hubs = classes.join(degree, "id").groupBy("component").agg(F.max(F.struct("count", "id")).alias("h"))
    known = classes.join(hubs, "component").select(F.col("id").alias("doc_id"), "component", F.col("h.id").alias("hub"), F.col("h.count").alias("links"))
    return materialized(sets.join(known, "doc_id", "left").select(
        *sets.columns, *[F.coalesce(c, "doc_id").alias(c) for c in ("component", "hub")], F.coalesce("links", F.lit(0)).alias("links")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the stored documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
