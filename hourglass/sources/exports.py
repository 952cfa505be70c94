"""Typing of export records into canonical time entries.

An export record is one line of a time-tracker CSV with every field still
raw text.  ``type_entries`` turns records into entries: trimmed text, nulls
for empty and ``NA`` cells, month-first dates, wall-clock timestamps and the
duration in whole seconds.  Typing is a pure projection: no row is dropped,
merged or reordered, and a record whose cells fail typing keeps its row with
nulls.  File order is carried by the (file id, record number) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.cells import (
    clean_cell,
    clock_seconds_from_text,
    date_from_text,
    duration_from_text,
    timestamp_from_parts,
)
from hourglass.sources.tables import EXPORT_FILES, EXPORT_LINES, read_table

# Text fields of an entry, in output order.
TEXT_FIELDS = (
    "member", "email", "client", "project", "task", "description", "billable", "tags",
)
# Raw cell columns read by the typing step.
RAW_CELLS = TEXT_FIELDS + (
    "start_date", "start_time", "end_date", "end_time", "duration",
)
# Typed entry columns, in output order, after the id columns.
ENTRY_FIELDS = TEXT_FIELDS + (
    "start_date", "start_ts", "end_date", "end_ts", "duration_s", "hours",
)


def type_entries(records: DataFrame, id_cols: tuple[str, ...] = ("export_id", "line_no")) -> DataFrame:
    """Type raw export records into entries, one output row per record.

    Raw cell columns the input lacks are treated as all-null.  Typing runs as
    three stacked projections: clean every cell once, parse the cleaned
    text, then combine dates with clock times.  Each cleaned or parsed value
    is used more than once, so Catalyst keeps the steps apart and each
    generated method stays small enough for the JIT to compile.
    """
    missing = [c for c in RAW_CELLS if c not in records.columns]
    if missing:
        records = records.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])
    ids = [F.col(c) for c in id_cols]
    cleaned = records.select(*ids, *[clean_cell(c).alias(c) for c in RAW_CELLS])
    parsed = cleaned.select(
        *ids, *TEXT_FIELDS,
        date_from_text(F.col("start_date")).alias("start_date"),
        clock_seconds_from_text(F.col("start_time")).alias("_start_clock"),
        date_from_text(F.col("end_date")).alias("end_date"),
        clock_seconds_from_text(F.col("end_time")).alias("_end_clock"),
        duration_from_text(F.col("duration")).alias("duration_s"),
    )
    return parsed.select(
        *ids, *TEXT_FIELDS,
        "start_date", timestamp_from_parts(F.col("start_date"), F.col("_start_clock")).alias("start_ts"),
        "end_date", timestamp_from_parts(F.col("end_date"), F.col("_end_clock")).alias("end_ts"),
        "duration_s", (F.col("duration_s") / F.lit(3600.0)).alias("hours"),
    )


def load_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed entries of the stored ``export_lines`` table.

    Lazy: a report that needs three columns makes Catalyst prune the scan and
    the typing to those three.
    """
    return type_entries(read_table(spark, tables_dir, EXPORT_LINES))


def with_account(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each entry's uploading ``account_id`` from its export file.

    An equi-join on the unique ``export_id``; AQE turns it into a broadcast
    join only when the file table is measured small enough at runtime.
    """
    return entries.join(files.select("export_id", "account_id"), "export_id")


def load_entries_with_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed entries with the ``account_id`` of their export file."""
    return with_account(load_entries(spark, tables_dir), read_table(spark, tables_dir, EXPORT_FILES))


def ingest_export_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored export record typed into one canonical entry."""
    return load_entries(spark, tables_dir)


def write_entry_table(entries: DataFrame, path: str) -> None:
    """Write typed entries to a new folder as Parquet partitioned by start month.

    Rows are first brought together by month, in tasks of even size, so that
    not every task writes a file for every month.

    Date-range reports over the written table then prune whole months at the
    scan; entries without a start date land in the null partition.
    """
    (entries.withColumn("start_month", F.trunc("start_date", "month")).hint("rebalance", "start_month")
     .write.partitionBy("start_month").parquet(path))


def read_entry_table(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read an entry table written by ``write_entry_table``.

    With a range, the month partitions outside it are skipped before any file
    is opened, and the exact day filter is applied on top.
    """
    df = spark.read.parquet(path)
    if start is not None and end is not None:
        lo = F.trunc(F.lit(start).cast("date"), "month")
        df = df.where(F.col("start_month").between(lo, F.lit(end).cast("date")))
    return df.drop("start_month")


# Check SQL (DuckDB) of the typed entries over a raw ``export_lines`` view.
# Used as the common table expression of the check SQL of every report.
def clean_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {t} IN ('', 'NA') THEN NULL ELSE {t} END"


def date_sql(c: str) -> str:
    t = clean_sql(c)
    p = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    return (f"CASE WHEN regexp_matches({t}, '{p}') THEN try_cast("
            f"regexp_extract({t}, '{p}', 3) || '-' || regexp_extract({t}, '{p}', 1) || '-' || "
            f"regexp_extract({t}, '{p}', 2) AS DATE) END")


def clock_valid_sql(tc: str) -> str:
    """DuckDB condition: the clock cell is a valid ``HH:MM:SS`` time."""
    t = clean_sql(tc)
    p = r"^(\d{2}):(\d{2}):(\d{2})$"
    return (f"coalesce(regexp_matches({t}, '{p}') AND try_cast(regexp_extract({t}, '{p}', 1) AS INT) <= 23 "
            f"AND try_cast(regexp_extract({t}, '{p}', 2) AS INT) <= 59 "
            f"AND try_cast(regexp_extract({t}, '{p}', 3) AS INT) <= 59, false)")


def ts_sql(dc: str, tc: str) -> str:
    t = clean_sql(tc)
    p = r"^(\d{2}):(\d{2}):(\d{2})$"
    ok = (f"regexp_matches({t}, '{p}') AND try_cast(regexp_extract({t}, '{p}', 1) AS INT) <= 23 "
          f"AND try_cast(regexp_extract({t}, '{p}', 2) AS INT) <= 59 "
          f"AND try_cast(regexp_extract({t}, '{p}', 3) AS INT) <= 59")
    return (f"CASE WHEN {date_sql(dc)} IS NOT NULL AND ({ok}) THEN "
            f"CAST({date_sql(dc)} AS TIMESTAMP) + to_seconds("
            f"try_cast(regexp_extract({t}, '{p}', 1) AS BIGINT) * 3600 + "
            f"try_cast(regexp_extract({t}, '{p}', 2) AS BIGINT) * 60 + "
            f"try_cast(regexp_extract({t}, '{p}', 3) AS BIGINT)) END")


def duration_sql(c: str) -> str:
    t = clean_sql(c)
    p = r"^(\d+):(\d{2}):(\d{2})$"
    return (f"CASE WHEN regexp_matches({t}, '{p}') AND try_cast(regexp_extract({t}, '{p}', 2) AS INT) <= 59 "
            f"AND try_cast(regexp_extract({t}, '{p}', 3) AS INT) <= 59 THEN "
            f"try_cast(regexp_extract({t}, '{p}', 1) AS BIGINT) * 3600 + "
            f"try_cast(regexp_extract({t}, '{p}', 2) AS BIGINT) * 60 + "
            f"try_cast(regexp_extract({t}, '{p}', 3) AS BIGINT) END")


TYPED_ENTRIES_SQL = (
    "SELECT export_id, line_no, "
    + ", ".join(f"{clean_sql(c)} AS {c}" for c in TEXT_FIELDS)
    + f", {date_sql('start_date')} AS start_date"
    + f", {ts_sql('start_date', 'start_time')} AS start_ts"
    + f", {date_sql('end_date')} AS end_date"
    + f", {ts_sql('end_date', 'end_time')} AS end_ts"
    + f", {duration_sql('duration')} AS duration_s"
    + f", {duration_sql('duration')} / 3600.0 AS hours"
    + " FROM export_lines"
)
