"""Loading uploads into the entry store, one current upload per account.

A refresh writes a whole new store beside the earlier one, so readers of the
earlier one aren't disturbed and a refresh that breaks off leaves it complete.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.plans.quality import CHECKED_CELLS, quarantine_bad_cells
from hourglass.session import shared_folder
from hourglass.sources.csv_text import cells_by_column, split_records
from hourglass.sources.exports import RAW_CELLS, type_entries
from hourglass.sources.headers import check_header, header_line_names
from hourglass.sources.tables import EXPORT_FILES, EXPORT_LINES, EXPORT_TEXTS, read_table

RECORD_ID = ("source", "file_id", "record_no")
STORED_FIELDS = (*RECORD_ID, "account_id", "uploaded_at", "member", "client", "project", "description", "billable", "tags",
                 "start_date", "start_ts", "duration_s")


def checked_uploads(files: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per uploaded file of either source with its account, upload time and header check."""
    def checked(df: DataFrame, source: str, file_id: str, names) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(file_id).alias("file_id"), "account_id",
                         F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"), *check_header(names))
    return checked(files, "lines", "export_id", F.col("header")).unionByName(
        checked(texts, "texts", "text_id", header_line_names(F.col("content"))))


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """The files that an account uploaded last, all those of one upload time together."""
    latest = uploads.groupBy("account_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    return uploads.join(latest, ["account_id", "uploaded_at"])


def records_of(uploads: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Untyped records of the given files, with the file's account and upload time."""
    file = uploads.select("source", "file_id", "account_id", "uploaded_at")
    from_lines = lines.select(F.col("export_id").alias("file_id"), F.col("line_no").alias("record_no"), *RAW_CELLS) \
        .join(file.where("source = 'lines'"), "file_id")
    wanted = texts.select(F.col("text_id").alias("file_id"), "content").join(file.where("source = 'texts'"), "file_id", "left_semi")
    from_texts = cells_by_column(split_records(wanted, "file_id"), "file_id").drop("extra").join(file.where("source = 'texts'"), "file_id")
    return from_lines.unionByName(from_texts)


def refresh_account_entries(spark: SparkSession, tables_dir: str, out_dir: str, stored_dir: str | None = None) -> DataFrame:
    """Write a new store to the new folder ``out_dir`` and return its entries.

    * ``rejected_files``: files whose header lacks a needed column, with the
      names they lack.  They give no entries and replace nothing.
    * ``bad_cells``: date, clock and duration cells of all other files that
      can't be read.  The entry stays, with null in that place.
    * ``entries``: the entries of every account's latest usable upload, repeats
      included.  Accounts without one keep their entries of ``stored_dir``, the
      folder of an earlier refresh.

    Refreshing again from the same uploads gives the same entries.
    """
    lines, files, texts = (read_table(spark, tables_dir, name) for name in (EXPORT_LINES, EXPORT_FILES, EXPORT_TEXTS))
    uploads = checked_uploads(files, texts)
    usable = uploads.where("accepted")
    uploads.where("not accepted").select("source", "file_id", "account_id", "uploaded_at", "missing") \
        .write.parquet(os.path.join(out_dir, "rejected_files"))

    cells = records_of(usable, lines, texts).select(*RECORD_ID, *CHECKED_CELLS)
    quarantine_bad_cells(cells, RECORD_ID).write.parquet(os.path.join(out_dir, "bad_cells"))

    entries = type_entries(records_of(latest_uploads(usable), lines, texts), (*RECORD_ID, "account_id", "uploaded_at")).select(*STORED_FIELDS)
    if stored_dir:
        stored = spark.read.parquet(os.path.join(stored_dir, "entries"))
        entries = entries.unionByName(stored.join(usable.select("account_id").distinct(), "account_id", "left_anti"))
    entries.write.parquet(path := os.path.join(out_dir, "entries"))
    return spark.read.parquet(path)


def refresh_account_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of a first refresh from the stored uploads; the store stays in the shared folder."""
    return refresh_account_entries(spark, tables_dir, f"{shared_folder(spark)}/store-{uuid.uuid4()}")
