"""From raw documents to shards of a training corpus.

Each stage takes (spark, docs, tables_dir), works on every document that the
stage before kept, and returns what goes on; between stages the documents are
stored as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import materialized, to_every_task
from hourglass.llm.decontamination import contamination
from hourglass.llm.language import UNKNOWN, fit_languages, identify_languages
from hourglass.llm.mixing import mix_sources
from hourglass.llm.near_duplicates import near_duplicates
from hourglass.llm.sharding import shard_plan
from hourglass.session import shared_folder
from hourglass.sources.tables import read_table

#: A document goes if its likeliest language is less likely than this.
MIN_LANGUAGE_SCORE = 0.5
#: A document goes if benchmark passages cover more of its words than this.
MAX_LEAKED_SHARE = 0.0
#: Column with a stage's own key of every row.
KEY = "_row_key"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = identify_languages(rows, fit_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    keyed = _keyed(docs)
    classes = near_duplicates(_by_key(keyed)).select(F.col("doc_id").alias(KEY), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)  # the smallest doc_id stays
    rows = materialized(keyed.select("doc_id", KEY).join(classes, KEY))
    kept = rows.groupBy("component_id").agg(F.min(order)[KEY].alias(KEY))
    dropped = materialized(rows.join(kept, KEY, "left_anti").select(KEY))  # fewer than the kept ones, so that the texts needn't be shuffled
    return keyed.join(to_every_task(dropped), KEY, "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents without benchmark passages."""
    keyed = _keyed(docs)
    found = contamination(_by_key(keyed), read_table(spark, tables_dir, "benchmark"))
    leaked = found.where(F.col("n_hit") > MAX_LEAKED_SHARE * F.col("n_words")).select(F.col("doc_id").alias(KEY))
    return keyed.join(leaked, KEY, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources to reach the mixture's weights."""
    return mix_sources(docs).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put every document into a shard and a slot."""
    return shard_plan(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key for every row, since a doc_id may be null or repeated.

    Rows of stored files are known by their file and place in it.  Where that
    doesn't tell all rows apart, they are stored along with their keys, so that
    every read sees the same ones.
    """
    spark = docs.sparkSession
    try:
        file = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(1 << 31))
        placed = docs.withColumn(KEY, F.shiftleft(file, 32) + F.col("_metadata.row_index"))
        rows, keys = placed.agg(F.count("*"), F.count_distinct(KEY)).first()
        if rows == keys:
            return placed
    except AnalysisException:  # not read from files
        pass
    docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(path := f"{shared_folder(spark)}/keyed-{uuid.uuid4()}")
    return spark.read.parquet(path)


def _by_key(keyed: DataFrame) -> DataFrame:
    """The texts with their row's key as doc_id."""
    return keyed.select(F.col(KEY).alias("doc_id"), "text")


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; the stages' results stay in the shared folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for i, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(path := f"{folder}/{i}-{name}")
        docs = spark.read.parquet(path)
    return docs
