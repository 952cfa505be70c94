"""Streaming reads of export records as files arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourglass.sources.exports import RAW_CELLS, type_entries

# Schema of a stored export record: the two ids, then every cell as raw text.
EXPORT_LINES_SCHEMA = StructType(
    [StructField("export_id", LongType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in RAW_CELLS]
)


def read_export_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export records of every Parquet file that lands in ``source_dir``.

    The file source remembers which files it has read in the query's
    checkpoint, so a restart neither skips nor re-reads a file.
    """
    reader = spark.readStream.schema(EXPORT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def typed_export_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed entries of arriving export records, typed exactly like stored ones."""
    return type_entries(read_export_stream(spark, source_dir, max_files_per_trigger))
