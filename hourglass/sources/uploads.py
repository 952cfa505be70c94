"""Uploads: combining all uploaded entries and keeping each account's latest upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.sources.csv_text import ingest_texts
from hourglass.sources.exports import ENTRY_FIELDS, TYPED_ENTRIES_SQL, type_entries, write_entry_table
from hourglass.sources.tables import EXPORT_FILES, EXPORT_LINES, EXPORT_TEXTS, read_table

#: What makes two records of an account alike.
RECORD_FIELDS = ("member", "client", "project", "description", "billable", "tags", "start_date", "start_ts", "end_ts", "duration_s")
COMBINED_FIELDS = ("client", "project", "description", "tags", "start_date", "duration_s")


def combine_uploads(lines: DataFrame, files: DataFrame, texts: DataFrame) -> DataFrame:
    """Entries of split records and of whole texts as one table, repeats kept.

    ``source`` names the origin (``lines`` or ``texts``), ``file_id`` and
    ``record_no`` give file order and ``account_id`` the uploading account.
    """
    from_lines = type_entries(lines).join(files.select("export_id", "account_id"), "export_id").select(
        F.lit("lines").alias("source"), F.col("export_id").alias("file_id"),
        F.col("line_no").alias("record_no"), "account_id", *COMBINED_FIELDS)
    from_texts = ingest_texts(texts).join(texts.select("text_id", "account_id"), "text_id").select(
        F.lit("texts").alias("source"), F.col("text_id").alias("file_id"),
        "record_no", "account_id", *COMBINED_FIELDS)
    return from_lines.unionByName(from_texts)


def current_upload_entries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """For every account, only the entries of its latest upload.

    An upload is all files of an account sharing one upload time.  The latest
    upload per account is a small aggregate over the file table; lines join
    it on their unique file id.
    """
    latest = files.groupBy("account_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    current = files.join(latest, ["account_id", "uploaded_at"]).select(
        "export_id", "account_id", F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"))
    entries = type_entries(lines).join(current, "export_id")
    return entries.select(
        "account_id", "uploaded_at", "export_id", "line_no",
        *[c for c in ENTRY_FIELDS if c in ("client", "project", "description", "tags", "start_date", "duration_s")])


def upload_changes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Records whose number differs between each account's latest upload and the one before.

    Only days that both uploads cover count, so a longer or shorter export
    period alone changes nothing.  An edited record shows up twice, in its old
    and in its new form.
    """
    latest = files.groupBy("account_id").agg(F.max("uploaded_at").alias("now"))
    dated = files.join(latest, "account_id")
    earlier = dated.where("uploaded_at < now").groupBy("account_id").agg(F.max("uploaded_at").alias("before"))
    compared = dated.join(earlier, "account_id").where("uploaded_at in (now, before)").select(
        "account_id", "export_id", "period_start", "period_end", (F.col("uploaded_at") == F.col("now")).alias("is_now"))
    # At most one row per account and calendar day.
    covered = compared.where("period_start <= period_end").select(
        "account_id", "is_now", F.explode(F.sequence("period_start", "period_end")).alias("start_date"))
    shared = covered.groupBy("account_id", "start_date").agg(F.count_distinct("is_now").alias("uploads")).where("uploads = 2").drop("uploads")
    entries = type_entries(lines).select("export_id", *RECORD_FIELDS).join(compared.select("export_id", "account_id", "is_now"), "export_id")
    counted = entries.join(shared, ["account_id", "start_date"]).groupBy("account_id", *RECORD_FIELDS).agg(
        F.count_if(~F.col("is_now")).alias("copies_before"), F.count_if("is_now").alias("copies_now"))
    return counted.where("copies_before <> copies_now")


def write_combined_entries(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the combined entry table, partitioned by start month."""
    write_entry_table(combine_uploads_job(spark, tables_dir), path)


def combine_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All uploaded entries, from split records and whole texts."""
    return combine_uploads(
        read_table(spark, tables_dir, EXPORT_LINES),
        read_table(spark, tables_dir, EXPORT_FILES),
        read_table(spark, tables_dir, EXPORT_TEXTS),
    )


def current_upload_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every account's latest upload."""
    return current_upload_entries(read_table(spark, tables_dir, EXPORT_LINES), read_table(spark, tables_dir, EXPORT_FILES))


def upload_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of every account's latest upload."""
    return upload_changes(read_table(spark, tables_dir, EXPORT_LINES), read_table(spark, tables_dir, EXPORT_FILES))


# Reference SQL (DuckDB): records whose number differs between the latest two uploads of an account.
UPLOAD_CHANGES_SQL = (
    f"WITH e AS ({TYPED_ENTRIES_SQL}), "
    "u AS (SELECT *, dense_rank() OVER (PARTITION BY account_id ORDER BY uploaded_at DESC) AS nth FROM export_files), "
    "r AS (SELECT u.account_id, u.nth, e.* FROM e JOIN u USING (export_id) WHERE u.nth <= 2 AND 2 = (SELECT count(DISTINCT v.nth) FROM u v "
    "WHERE v.account_id = u.account_id AND v.nth <= 2 AND e.start_date BETWEEN v.period_start AND v.period_end)) "
    f"SELECT account_id, {', '.join(RECORD_FIELDS)}, count(*) FILTER (nth = 2) AS copies_before, count(*) FILTER (nth = 1) AS copies_now "
    "FROM r GROUP BY ALL HAVING copies_before <> copies_now")

# Reference SQL (DuckDB): entries of every account's latest upload.
CURRENT_UPLOAD_ENTRIES_SQL = (
    f"WITH e AS ({TYPED_ENTRIES_SQL}), "
    "cur AS (SELECT export_id, account_id, uploaded_at FROM export_files f WHERE uploaded_at = "
    "(SELECT max(uploaded_at) FROM export_files g WHERE g.account_id = f.account_id)) "
    "SELECT cur.account_id, cur.uploaded_at, e.export_id, e.line_no, e.client, e.project, e.description, "
    "e.tags, e.start_date, e.duration_s FROM e JOIN cur USING (export_id)")
