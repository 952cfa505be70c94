"""Bar-label wrapping for every client and project name in the history.

Reports fold and pool bars by their greedily wrapped label, which is one
Spark expression.  The charts' own line breaker minimises raggedness, which
can break lines differently; this job lists, for every distinct name, both
wrappings and whether they differ, so chart labels can be rendered exactly.
The names are reduced to distinct values by Spark before the per-name
dynamic program runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.labels import squeeze_space, wrap_greedy
from hourglass.functions.wrapping import wrap_min_raggedness_udf
from hourglass.plans.bars import CLIENT_WIDTH, PROJECT_WIDTH
from hourglass.sources.exports import load_entries

LABEL_KINDS = (("client", CLIENT_WIDTH), ("project", PROJECT_WIDTH))


def wrap_labels(entries: DataFrame) -> DataFrame:
    """Per distinct client and project name: greedy and minimum-raggedness wrappings."""
    out = None
    for kind, width in LABEL_KINDS:
        names = entries.where(F.col(kind).isNotNull()).select(F.col(kind).alias("name")).distinct()
        wrapped = names.select(
            F.lit(kind).alias("kind"), "name", F.lit(width).alias("width"),
            wrap_greedy("name", width).alias("greedy"),
            wrap_min_raggedness_udf(squeeze_space("name"), width).alias("wrapped"))
        out = wrapped if out is None else out.unionByName(wrapped)
    return out.select(
        "*", (F.size(F.split("wrapped", "\n"))).alias("lines"),
        (F.col("greedy") != F.col("wrapped")).alias("differs"))


def wrap_labels_min_raggedness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label wrappings of every client and project name in the stored entries."""
    return wrap_labels(load_entries(spark, tables_dir))
