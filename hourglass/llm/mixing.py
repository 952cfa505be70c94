"""Mixing sources to target weights by a temperature.

A source's share of the tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are).  Bisection finds the exponent that meets a target:
an entropy of the mixture, or a limit on how often a text is repeated.  Each
source then gives its documents in blocks: whole passes over a random order of
its blocks, and as much of one more pass as its budget of tokens leaves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.llm.common import materialized
from hourglass.sources.tables import read_table

#: Blocks of each source; a budget is met to within half a block.
BLOCKS = 1024
MAX_REPEATS = 2.0


def tempered(tokens: Mapping[str, float], exponent: float) -> dict[str, float]:
    """Weights in proportion to each source's share to the power ``exponent``."""
    total = sum(tokens.values())
    raised = {source: (n / total) ** exponent for source, n in tokens.items()}
    return {source: w / sum(raised.values()) for source, w in raised.items()}


def entropy(weights: Mapping[str, float]) -> float:
    """Entropy of the weights in nats."""
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def passes_needed(tokens: Mapping[str, float], weights: Mapping[str, float]) -> dict[str, float]:
    """Passes over each source in the smallest mixture with these weights that uses every text."""
    budget = max(tokens[s] / weights[s] for s in tokens)
    return {s: budget * weights[s] / tokens[s] for s in tokens}


def bisected_exponent(fits: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] that fits, if every larger one does, too; 1 if none does."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def passes_by_source(tokens: Mapping[str, float], target_entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> dict[str, float]:
    """How many passes each source gives.

    Takes the smallest exponent under which no text is needed more than
    ``max_repeats`` times and, if ``target_entropy`` is given, the mixture has
    no more entropy than that.  Every source gives at least one whole pass.
    """
    tokens = {s: n for s, n in tokens.items() if n > 0}
    if not tokens:
        return {}

    def fits(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        return max(passes_needed(tokens, weights).values()) <= max_repeats and (target_entropy is None or entropy(weights) <= target_entropy)

    return passes_needed(tokens, tempered(tokens, bisected_exponent(fits)))


def token_estimate(text: Column) -> Column:
    """Tokens of a text, taken as a quarter of its UTF-8 bytes and at least 1."""
    return F.greatest(F.lit(1), F.round(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS, blocks: int = BLOCKS) -> DataFrame:
    """Repeat documents so that their sources reach the tempered weights.

    ``docs`` needs doc_id, text and source, and keeps all its columns.  Every
    row comes back at least once; those of the smaller sources come back in
    up to ``max_repeats`` passes, numbered from 0 in ``mix_pass``.  Null is a
    source like any other.  Rows are dealt to blocks by a hash of doc_id and
    text, so a source of any size spreads over ``blocks`` groups.
    """
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    sizes = materialized(docs.select(source.alias("_source"), block.alias("_block"), token_estimate(F.col("text")).alias("tokens"))
                         .groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens")))
    # One row per source: names of data sets, not of hosts or pages.
    tokens = {r._source: r.tokens for r in sizes.groupBy("_source").agg(F.sum("tokens").alias("tokens")).collect()}
    passes = passes_by_source(tokens, target_entropy, max_repeats)
    if not passes:
        return docs.withColumn("mix_pass", F.lit(0))
    planned = docs.sparkSession.createDataFrame(
        [(s, int(p + 1e-9), (p - int(p + 1e-9)) * tokens[s]) for s, p in passes.items()], "_source string, whole int, rest double")
    shuffled = Window.partitionBy("_source").orderBy(F.xxhash64("_source", "_block", F.lit("order")))
    more = (F.sum("tokens").over(shuffled) - F.col("tokens") / 2 <= F.col("rest")).cast("int")
    copies = sizes.join(F.broadcast(planned), "_source").select("_source", "_block", (F.col("whole") + more).alias("_copies"))
    rows = docs.drop("mix_pass").select(F.struct("*").alias("row"), source.alias("_source"), block.alias("_block"))
    return rows.join(F.broadcast(copies), ["_source", "_block"]) \
        .select("row.*", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("mix_pass"))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture of the stored documents: which of them each pass takes, with their sources and token estimates."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs.select("doc_id", "text", "source")).select("doc_id", "source", "mix_pass", token_estimate(F.col("text")).alias("tokens"))
