"""Ranked search for the words of a set of queries in all documents.

Documents stay where they are: every task indexes its documents for the words
that the queries use, a batch at a time, and keeps the best of each query.  A
query is answered by a mixture of two ways.  Its short posting lists are added
up term by term into one list of documents with their sums (the accumulators).
That list then takes part, like one more term with a bound, in going through
the documents against the long lists: a document is only looked up in them
while the sum so far plus the bounds of the lists left could still enter the
best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.llm.common import ship_with_tasks
from hourglass.sources.tables import read_table

#: Query texts sent to every task at once; more queries take several passes over the documents.
QUERIES_PER_PASS = 10_000
#: Lists up to this share of a batch's documents are short.
SHORT_SHARE = 1 / 16
#: Saturation and length weight of the score, in hundredths where they are fractions.
LENGTH_PERCENT, SATURATION = 75, 8

#: A-Z become a-z; every other ASCII character but digits and letters separates terms.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of ``text`` in lower case (A-Z only), in order."""
    return text.encode().translate(FOLDED).split() if text else []


class Statistics:
    """What the scores need to know of all documents."""

    def __init__(self, documents: int, length: int, holding: Mapping[bytes, int]):
        self.documents, self.length = documents, max(length, 1)
        self.numbers = {term: i for i, term in enumerate(holding)}
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.values()], dtype=np.int64)


class Batch:
    """Posting lists of one batch of documents: for each term the documents that hold it, ascending, and what it adds to their scores."""

    def __init__(self, texts: list[str | None], known: Statistics):
        found, holders, lengths = [], [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            words = terms(text)
            lengths[i] = len(words)
            numbers = [n for n in map(known.numbers.get, words) if n is not None]
            found += numbers
            holders.append(len(numbers))
        self.size = len(texts)
        pairs, times = np.unique(np.array(found, dtype=np.int64) * self.size + np.repeat(np.arange(self.size), holders), return_counts=True)
        term, self.docs = np.divmod(pairs, max(self.size, 1))
        length_part = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * known.documents // known.length
        self.scores = known.weights[term] * (10 ** 9 * times // (1000 * times + SATURATION * length_part[self.docs]))
        self.starts = np.searchsorted(term, np.arange(len(known.weights) + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.starts[term], self.starts[term + 1])
        return self.docs[span], self.scores[span]

    def candidates(self, query: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents scoring at least ``least`` (and above 0), ascending, with their scores.

        ``query`` has the number of times that each term occurs in it.
        """
        lists = [(docs, scores * times) for term, times in query.items() for docs, scores in [self.postings(term)] if len(docs)]
        if not lists:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        short = [entry for entry in lists if len(entry[0]) <= self.size * SHORT_SHARE]
        sums = np.zeros(self.size, dtype=np.int64)
        for docs, scores in short:
            sums[docs] += scores
        long = sorted(((int(scores.max()), docs, scores) for docs, scores in lists if len(docs) > self.size * SHORT_SHARE), key=lambda entry: entry[0])

        # The lists with the lowest bounds can't lift a document into the best on their own, so it must be in one of the others.
        bounds = np.cumsum([0, *[bound for bound, _, _ in long]])
        optional = int(np.searchsorted(bounds, max(least, 1), side="left")) - 1
        seen = sums > 0
        for _, docs, scores in long[optional:]:
            sums[docs] += scores
            seen[docs] = True
        docs = np.flatnonzero(seen & (sums + bounds[optional] >= least))
        totals = sums[docs]
        for i in range(optional - 1, -1, -1):
            _, holders, scores = long[i]
            at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            totals = totals + np.where(holders[at] == docs, scores[at], 0)
            able = totals + bounds[i] >= least
            docs, totals = docs[able], totals[able]
        able = (totals >= least) & (totals > 0)
        return docs[able], totals[able]


def statistics(docs: DataFrame, vocabulary: list[bytes]) -> Statistics:
    """Count the documents with any term, all their terms, and the documents that hold each term of ``vocabulary``."""
    wanted = {term: i for i, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(wanted), dtype=np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = terms(text)
                documents, length = documents + bool(words), length + len(words)
                holding[[wanted[w] for w in wanted.keys() & set(words)]] += 1
        counts = np.concatenate([holding, [documents, length]])
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["nth", "n"])

    found = {r.nth: r.n for r in docs.select("text").mapInArrow(count, "nth long, n long").groupBy("nth").agg(F.sum("n").alias("n")).collect()}
    return Statistics(found.get(len(wanted), 0), found.get(len(wanted) + 1, 0), {term: found.get(i, 0) for term, i in wanted.items()})


def search(docs: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each query.

    ``docs`` needs doc_id (an integer) and text, ``queries`` item_id and text;
    other columns are ignored.  Returns item_id, rank (from 1), doc_id and score
    for scores above 0; equal scores rank by ascending doc_id.  Rarer terms
    weigh more, repeated ones saturate, and long documents count less.  A null
    text has no terms; documents without doc_id count in the statistics, but
    aren't found.  Repeated rows are ranked one by one.
    """
    passes = max(1, math.ceil(queries.count() / QUERIES_PER_PASS))
    numbered = queries.select("item_id", "text")
    found = [_search(docs, numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i), best) for i in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search(docs: DataFrame, queries: DataFrame, best: int) -> DataFrame:
    """``search`` for so many queries as one pass takes."""
    ship_with_tasks(__name__)
    asked = queries.collect()
    words = [Counter(terms(q.text)) for q in asked]
    known = statistics(docs, sorted(set().union(*words)))
    wanted = [{known.numbers[t]: n for t, n in query.items()} for query in words]

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, dtype=np.int64)
        top = [(none, none)] * len(wanted)
        for rows in batches:
            batch, ids = Batch(rows.column(1).to_pylist(), known), rows.column(0).to_numpy()
            for i, query in enumerate(wanted):
                top_ids, top_scores = top[i]
                least = int(top_scores[-1]) if len(top_scores) == best else 1
                places, scores = batch.candidates(query, least)
                if len(places):
                    top_ids, top_scores = np.concatenate([top_ids, ids[places]]), np.concatenate([top_scores, scores])
                    order = np.lexsort((top_ids, -top_scores))[:best]
                    top[i] = top_ids[order], top_scores[order]
        nth = np.repeat(np.arange(len(top)), [len(ids) for ids, _ in top])
        yield pa.RecordBatch.from_arrays(
            [pa.array(nth), pa.array(np.concatenate([none, *[i for i, _ in top]])), pa.array(np.concatenate([none, *[s for _, s in top]]))],
            ["nth", "doc_id", "score"])

    found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(best_of_task, "nth long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("nth").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= best)
    items = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(asked)], f"nth long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(items), "nth").select("item_id", "rank", "doc_id", "score")


def lexical_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best stored documents for each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
