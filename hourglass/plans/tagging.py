"""Suggesting a tag for untagged entries from tagged ones.

A back-off majority model, trained and applied as Spark aggregations and
joins.  Each untagged entry is matched, from the most specific context to
the least, against what tagged entries with the same context were tagged:

1. normalised description, client and project
2. normalised description and project
3. normalised description
4. client and project
5. project
6. client

A context is used only when enough tagged entries share it and its leading
tag holds a clear majority; otherwise the next context is tried, and the
overall most common tag is the last resort.  The normalised description
keeps letters only, lower-cased, so ``Admin abstract #244`` and
``admin abstract #12`` share a context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.operators.joins import null_safe_key
from hourglass.sources.exports import load_entries

# Contexts from the most specific to the least, with their names.
CONTEXTS = (
    ("description+client+project", ("desc_key", "client", "project")),
    ("description+project", ("desc_key", "project")),
    ("description", ("desc_key",)),
    ("client+project", ("client", "project")),
    ("project", ("project",)),
    ("client", ("client",)),
)
MIN_SUPPORT = 20
MIN_CONFIDENCE = 0.5


def description_key(c: str = "description") -> Column:
    """Letters of a description only, lower-cased, with single spaces."""
    letters = F.regexp_replace(F.lower(F.col(c)), r"[^\p{L}]+", " ")
    return F.nullif(F.trim(letters), F.lit(""))


def _contexts(df: DataFrame) -> DataFrame:
    keyed = df.withColumn("desc_key", description_key())
    ctx = F.array(*[
        F.struct(F.lit(level).alias("level"), F.concat_ws("|", *[null_safe_key(c) for c in cols]).alias("ctx"))
        for level, (_, cols) in enumerate(CONTEXTS)
    ])
    return keyed.select("*", F.explode(ctx).alias("_c")).select("*", "_c.level", "_c.ctx").drop("_c")


def fit_tag_contexts(tagged: DataFrame, min_support: int = MIN_SUPPORT,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Leading tag of every usable (level, context): ``tag``, ``support``, ``confidence``."""
    counts = _contexts(tagged).groupBy("level", "ctx", "tags").agg(F.count(F.lit(1)).alias("n"))
    # A context holds at most as many rows as there are distinct tags.
    w = Window.partitionBy("level", "ctx")
    ranked = counts.select(
        "*", F.sum("n").over(w).alias("support"),
        F.row_number().over(w.orderBy(F.col("n").desc(), F.col("tags"))).alias("_r"))
    best = ranked.where(F.col("_r") == 1).select(
        "level", "ctx", F.col("tags").alias("tag"), "support", (F.col("n") / F.col("support")).alias("confidence"))
    return best.where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))


def suggest_tags(untagged: DataFrame, model: DataFrame, fallback: Column) -> DataFrame:
    """Best suggestion per untagged entry: the most specific usable context, else ``fallback``."""
    hits = _contexts(untagged.select("export_id", "line_no", "description", "client", "project")).join(
        model, ["level", "ctx"])
    best = hits.groupBy("export_id", "line_no").agg(
        F.min_by(F.struct("tag", "level", "support", "confidence"), "level").alias("_b"))
    names = F.array(*[F.lit(name) for name, _ in CONTEXTS])
    out = untagged.select("export_id", "line_no", "client", "project", "description").join(
        best, ["export_id", "line_no"], "left")
    return out.select(
        "export_id", "line_no", "client", "project", "description",
        F.coalesce(F.col("_b.tag"), fallback).alias("suggested_tag"),
        F.coalesce(F.element_at(names, F.col("_b.level") + 1), F.lit("overall")).alias("basis"),
        F.col("_b.support").alias("support"),
        F.col("_b.confidence").alias("confidence"),
    )


def suggest_missing_tags(entries: DataFrame, min_support: int = MIN_SUPPORT,
                         min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """A suggested tag for every entry without one, learned from the tagged entries."""
    tagged = entries.where(F.col("tags").isNotNull())
    untagged = entries.where(F.col("tags").isNull())
    model = fit_tag_contexts(tagged, min_support, min_confidence)
    overall = (tagged.groupBy("tags").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), "tags").limit(1).select("tags"))
    return suggest_tags(untagged, model, overall.scalar())


def suggest_missing_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag suggestions for every untagged stored entry."""
    return suggest_missing_tags(load_entries(spark, tables_dir))
