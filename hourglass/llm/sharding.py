"""Shards of nearly equal size by sampled splitters."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.llm.common import hash_fraction, materialized
from hourglass.sources.tables import read_table

#: Rows per range from which more ranges are made, so that numbering a range stays a small sort.
ROWS_PER_RANGE = 1_000_000


def sampled_splitters(sized: DataFrame, ranges: int, total: int, draws_per_range: int = 32) -> list[float]:
    """Ascending splitters that cut the keys into ``ranges`` ranges of about equal size.

    Each row is drawn in proportion to its size, ``draws_per_range`` times
    ``ranges`` draws in all; the splitters are quantiles of the draws.
    """
    share = F.col("size") * F.lit(ranges * draws_per_range / total)
    draws = F.floor(share + hash_fraction(F.col("tie"), F.lit("draw"))).cast("long")
    sample = sized.select("key", draws.alias("draws")).where("draws > 0")
    found = sample.agg(F.percentile("key", [i / ranges for i in range(1, ranges)], F.col("draws")).alias("s")).first().s
    return sorted(set(found or []))


def shard_plan(docs: DataFrame, shards: int = 16, ranges_per_shard: int = 64) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    The key of a document is a hash of its text, so a shard is a random
    mixture and equal texts lie side by side.  Size-weighted samples of the
    keys give splitters for many small ranges; a range that still holds more
    than its share, such as one text with very many copies, is subdivided by
    document.  Whole ranges then fill the shards in key order, by their exact
    sizes.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, shard, and slot, the
    row's gapless position in its shard.  A null text has no bytes; null ids
    and repeated rows are placed like any other row.  An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = materialized(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        hash_fraction(text).alias("key"), F.xxhash64("doc_id", text).alias("tie")))
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    n_ranges = max(shards * ranges_per_shard, -(-rows // ROWS_PER_RANGE))
    splitters = sampled_splitters(sized, n_ranges, max(total, 1))
    inner = [s for s in splitters if 0 < s]
    ranged = Bucketizer(splits=[float("-inf"), *inner, 2.0, float("inf")], inputCol="key", outputCol="range").transform(sized)

    # At most n_ranges rows, and at most twice as many parts: small enough to send to every task.
    parts = F.greatest(F.lit(1), F.round(F.sum("size") * F.lit(n_ranges / max(total, 1)))).cast("long")
    ranges = ranged.groupBy("range").agg(parts.alias("parts"))
    divided = ranged.join(F.broadcast(ranges), "range").withColumn("part", F.pmod("tie", "parts")).drop("parts")
    cells = divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    in_order = Window.orderBy("range", "part")
    middle = F.sum("bytes").over(in_order) - F.col("bytes") / 2
    cells = cells.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("rows")
    cells = cells.select("range", "part", "shard", before.alias("before"))

    position = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "tie")) - 1
    return divided.withColumn("position", position).join(F.broadcast(cells), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("position")).cast("long").alias("slot"))


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents in 16 shards of nearly equal bytes."""
    return shard_plan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
