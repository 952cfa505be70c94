"""Passages of a benchmark found in documents, by a prefix-filtered join.

Every benchmark item becomes windows of consecutive words.  A document holds a
window only if it holds the window's rarest word, so that word is the one
token (the prefix) to join on; the word's place in the window says where the
window would have to start, and the words there are then compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import ascii_lower, materialized, to_every_task
from hourglass.sources.tables import read_table

#: What separates words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Windows (about 200 bytes each) sent to every task at once; a larger benchmark takes several passes.
WINDOWS_PER_PASS = 200_000


def words(text: Column) -> Column:
    """The words of ``text`` in lower case (A-Z only); none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows with the ids of their items: window (array of words), items (array of strings).

    An item of fewer words is one window; one without words has none.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words")) \
        .where(F.size("words") > 0) \
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each window's rarest word in ``docs`` (column ``words``) and its place, ``offset``."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = docs.select(F.explode("words").alias("word")).join(to_every_task(vocabulary), "word").groupBy("word").count()
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "word")) \
        .join(counts, "word", "left").select("window", "items", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "word").alias("w"))
    # A window with a word that no document has can't occur.
    return placed.groupBy("window").agg(F.first("items").alias("items"), F.min("w").alias("w")).where("w.n > 0") \
        .select("window", "items", F.col("w.offset").alias("offset"), F.col("w.word").alias("word"))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """How much of each document is inside occurrences of benchmark windows.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Returns one row per document: doc_id, n_words, n_hit (words inside any occurrence), items (ids as sorted
    strings) and contaminated.  A null text has no words, a null item_id
    counts for the hits but isn't listed, and rows that repeat a doc_id with
    its text are one document.  Empty tables give no rows or no hits.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    windows = materialized(benchmark_windows(benchmark, window_words))
    windows = materialized(with_rarest_word(windows, docs))
    passes = max(1, math.ceil(windows.count() / windows_per_pass))

    # The word at position 0 stays without a match, so every document keeps a row.
    placed = docs.select("doc_id", "text_key", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "word"))
    found = None
    for i in range(passes):
        some = windows.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == i) if passes > 1 else windows
        start = F.col("pos") - F.col("offset")
        fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
        same = fits & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
        hits = placed.join(F.broadcast(some.withColumnRenamed("word", "rarest")), (F.col("word") == F.col("rarest")) & same, "left")
        first_row = F.coalesce(F.col("pos"), F.lit(0)) == 0
        hits = hits.where(F.col("window").isNotNull() | (first_row if i == 0 else F.lit(False))).select(
            "doc_id", "text_key", "n_words", "items", "pos",
            F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + F.size("window")).alias("end"))).alias("span"))
        found = hits if found is None else found.unionByName(hits)
    return _per_document(found)


def _per_document(hits: DataFrame) -> DataFrame:
    """Lengths of the united spans and the items, for each document."""
    per_doc = hits.groupBy("doc_id", "text_key", "n_words").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    add = lambda seen, span: F.struct(
        (seen["covered"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["end"]))).alias("covered"),
        F.greatest(seen["end"], span["end"]).alias("end"))
    n_hit = F.aggregate("spans", zero, add)["covered"].cast("long")
    return per_doc.select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.sort_array("items").alias("items")) \
        .withColumn("contaminated", F.col("n_hit") > 0)


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the stored documents."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
