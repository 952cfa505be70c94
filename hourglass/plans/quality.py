"""Data-quality checks over the raw and typed export records.

These jobs surface what the reports would otherwise silently absorb: copies
that count twice, entries that run past midnight, stated durations that
disagree with the clock, records outside their file's period, client names
split by spelling, and cells that fail typing.  Each is a scan with at most
one aggregation or one join on a unique key; none changes the entry rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.cells import (
    clean_cell,
    is_valid_clock,
    parse_date_mdy,
    parse_duration_seconds,
)
from hourglass.functions.labels import name_key
from hourglass.operators.aggregates import lenient_sum
from hourglass.plans.check_sql import with_entries
from hourglass.sources.exports import (
    TYPED_ENTRIES_SQL,
    clean_sql,
    clock_valid_sql,
    date_sql,
    duration_sql,
    type_entries,
)
from hourglass.sources.tables import EXPORT_FILES, EXPORT_LINES, read_table

ID_COLS = ("export_id", "line_no")

# Cells checked by the quarantine, with the typing that judges them.
CHECKED_CELLS = ("start_date", "start_time", "end_date", "end_time", "duration")


def duplicate_records(lines: DataFrame) -> DataFrame:
    """Groups of raw records equal in every cell but their ids.

    Records are compared by the SHA-256 digest of all their cells, so long
    descriptions are never shuffled; null equals null, but not an empty cell.
    Copies are reduced per (record, file) first, so a record copied many times
    within a file is one row before the grouping.  One row per group of two or
    more copies: the first (export_id, line_no), the number of copies and of
    distinct files.
    """
    cells = [c for c in lines.columns if c not in ID_COLS]
    # JSON leaves null cells out and names the others, so different records never read alike.
    record = F.unhex(F.sha2(F.to_json(F.struct(*cells), {"ignoreNullFields": "true"}), 256))
    per_file = lines.select(record.alias("_record"), *ID_COLS).groupBy("_record", "export_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first_line"))
    groups = per_file.groupBy("_record").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min(F.struct("export_id", "_first_line")).alias("_first"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.export_id").alias("export_id"),
        F.col("_first._first_line").alias("line_no"),
        "copies", "files")


def entries_past_midnight(entries: DataFrame) -> DataFrame:
    """Entries ending on a later day than they start, with the days spanned."""
    return entries.where(F.col("end_date") > F.col("start_date")).select(
        "export_id", "line_no", "client", "start_date", "end_date", "duration_s",
        F.datediff("end_date", "start_date").alias("days_spanned"))


def duration_mismatch(entries: DataFrame) -> DataFrame:
    """Entries whose stated duration differs from the seconds between their clocks."""
    clock_s = F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts"))
    e = entries.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
                      & F.col("duration_s").isNotNull())
    e = e.select("export_id", "line_no", "duration_s", clock_s.cast("long").alias("clock_s"))
    return e.where(F.col("clock_s") != F.col("duration_s")).withColumn(
        "diff_s", F.col("duration_s") - F.col("clock_s"))


def late_entries(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Entries whose start date lies outside their file's requested period."""
    e = entries.select("export_id", "line_no", "start_date").join(
        files.select("export_id", "period_start", "period_end"), "export_id")
    before = F.col("start_date") < F.col("period_start")
    e = e.where(before | (F.col("start_date") > F.col("period_end")))
    days = F.when(before, F.datediff("period_start", "start_date")).otherwise(
        F.datediff("start_date", "period_end"))
    return e.select("export_id", "line_no", "start_date", "period_start", "period_end", days.alias("days_outside"))


def client_name_variants(entries: DataFrame) -> DataFrame:
    """Client spellings that differ only in case or inner spacing.

    Entries reduce to one row per (key, spelling) first; the count of
    spellings per key is then a window over those few rows.
    """
    e = entries.where(F.col("client").isNotNull()).withColumn("norm", name_key("client"))
    g = e.groupBy("norm", "client").agg(
        F.count(F.lit(1)).alias("entries"), (lenient_sum() / F.lit(3600.0)).alias("hours"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return g.withColumn("_spellings", spellings).where(F.col("_spellings") >= 2).drop("_spellings")


def export_profile(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per export file: records, null and unparsed cells, date span, out-of-period and long entries."""
    typed = type_entries(lines.withColumnRenamed("start_date", "_raw_start").withColumn(
        "start_date", F.col("_raw_start")), ("export_id", "line_no", "_raw_start"))
    e = typed.join(files.select("export_id", "period_start", "period_end"), "export_id")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    outside = (F.col("start_date") < F.col("period_start")) | (F.col("start_date") > F.col("period_end"))
    stats = e.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("records"),
        count_if(F.col("client").isNull()).alias("null_client"),
        count_if(F.col("project").isNull()).alias("null_project"),
        count_if(F.col("tags").isNull()).alias("null_tags"),
        count_if(F.col("duration_s").isNull()).alias("null_duration"),
        count_if(clean_cell("_raw_start").isNotNull() & F.col("start_date").isNull()).alias("bad_start_date"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
        count_if(outside).alias("outside_period"),
        count_if(F.col("duration_s") >= 86400).alias("over_24h"),
    )
    counts = ["records", "null_client", "null_project", "null_tags", "null_duration",
              "bad_start_date", "outside_period", "over_24h"]
    out = files.select("export_id").join(stats, "export_id", "left")
    return out.select(
        "export_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts[:6]],
        "first_start", "last_start",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts[6:]],
    )


def quarantine_bad_cells(lines: DataFrame, id_cols: Sequence[str] = ID_COLS) -> DataFrame:
    """Every non-empty date, clock or duration cell that fails typing, with its raw text.

    One pass with no shuffle: each record yields an array of its failing cells,
    which is exploded.  The entry rows themselves are left as they are.
    """
    def failing(cell: str):
        if cell in ("start_date", "end_date"):
            bad = parse_date_mdy(cell).isNull()
        elif cell in ("start_time", "end_time"):
            bad = ~is_valid_clock(cell)
        else:
            bad = parse_duration_seconds(cell).isNull()
        present = clean_cell(cell).isNotNull()
        return F.when(present & bad, F.struct(F.lit(cell).alias("column"), F.col(cell).alias("raw")))

    cells = [c for c in CHECKED_CELLS if c in lines.columns]
    bad = F.filter(F.array(*[failing(c) for c in cells]), lambda x: x.isNotNull())
    return lines.select(*id_cols, F.explode(bad).alias("_bad")).select(
        *id_cols, F.col("_bad.column").alias("column"), F.col("_bad.raw").alias("raw"))


# Jobs over stored tables -------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_LINES)


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_entries(_lines(spark, tables_dir))


def duplicate_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of copied export records."""
    return duplicate_records(_lines(spark, tables_dir))


def entries_past_midnight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that end on a later day than they start."""
    return entries_past_midnight(_entries(spark, tables_dir))


def duration_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose duration disagrees with their clocks."""
    return duration_mismatch(_entries(spark, tables_dir))


def late_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries outside their export file's period."""
    return late_entries(_entries(spark, tables_dir), read_table(spark, tables_dir, EXPORT_FILES))


def client_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client names split across spellings."""
    return client_name_variants(_entries(spark, tables_dir))


def export_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every export file."""
    return export_profile(_lines(spark, tables_dir), read_table(spark, tables_dir, EXPORT_FILES))


def quarantine_bad_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that fail typing, for review."""
    return quarantine_bad_cells(_lines(spark, tables_dir))


# Check SQL (DuckDB) -----------------------------------------------------------

# Groups of records equal in every cell but their ids.
DUPLICATE_RECORDS_SQL = (
    "WITH k AS (SELECT *, ROW(member, email, client, project, task, description, billable, start_date, "
    "start_time, end_date, end_time, duration, tags) AS cells FROM export_lines), "
    "g AS (SELECT cells, count(*) AS copies, count(DISTINCT export_id) AS files, "
    "min((export_id, line_no)) AS first FROM k GROUP BY cells) "
    "SELECT first[1] AS export_id, first[2] AS line_no, copies, files FROM g WHERE copies >= 2")

# Entries that end on a later day than they start.
ENTRIES_PAST_MIDNIGHT_SQL = (
    f"WITH e AS ({TYPED_ENTRIES_SQL}) SELECT export_id, line_no, client, start_date, end_date, duration_s, "
    "CAST(end_date - start_date AS INTEGER) AS days_spanned FROM e WHERE end_date > start_date")

# Entries whose stated duration differs from their clocks.
DURATION_MISMATCH_SQL = (
    f"WITH e AS ({TYPED_ENTRIES_SQL}), c AS (SELECT export_id, line_no, duration_s, "
    "CAST(epoch(end_ts) - epoch(start_ts) AS BIGINT) AS clock_s FROM e WHERE start_ts IS NOT NULL "
    "AND end_ts IS NOT NULL AND duration_s IS NOT NULL) "
    "SELECT *, duration_s - clock_s AS diff_s FROM c WHERE clock_s <> duration_s")

# Entries outside their export file's period.
LATE_ENTRIES_SQL = (
    f"WITH e AS ({TYPED_ENTRIES_SQL}) SELECT e.export_id, e.line_no, e.start_date, f.period_start, "
    "f.period_end, CAST(CASE WHEN e.start_date < f.period_start THEN f.period_start - e.start_date "
    "ELSE e.start_date - f.period_end END AS INTEGER) AS days_outside FROM e "
    "JOIN export_files f USING (export_id) WHERE e.start_date < f.period_start OR e.start_date > f.period_end")

# Client spellings that differ only in case or spacing.
CLIENT_NAME_VARIANTS_SQL = with_entries(
    "n AS (SELECT lower(regexp_replace(client, '\\s+', ' ', 'g')) AS norm, client, duration_s FROM entries "
    "WHERE client IS NOT NULL), g AS (SELECT norm, client, count(*) AS entries, "
    "coalesce(sum(duration_s), 0) / 3600.0 AS hours FROM n GROUP BY norm, client) "
    "SELECT * FROM g WHERE norm IN (SELECT norm FROM g GROUP BY norm HAVING count(*) >= 2)")


def _export_profile_sql() -> str:
    raw_start = "CASE WHEN regexp_replace(l.start_date, '^\\s+|\\s+$', '', 'g') IN ('', 'NA') THEN NULL " \
                "ELSE l.start_date END"
    return (
        f"WITH e AS ({TYPED_ENTRIES_SQL}), j AS (SELECT e.*, f.period_start, f.period_end, "
        f"{raw_start} AS raw_start FROM e JOIN export_lines l ON e.export_id = l.export_id "
        "AND e.line_no = l.line_no JOIN export_files f ON e.export_id = f.export_id), "
        "s AS (SELECT export_id, count(*) AS records, count(*) FILTER (WHERE client IS NULL) AS null_client, "
        "count(*) FILTER (WHERE project IS NULL) AS null_project, count(*) FILTER (WHERE tags IS NULL) "
        "AS null_tags, count(*) FILTER (WHERE duration_s IS NULL) AS null_duration, count(*) FILTER "
        "(WHERE raw_start IS NOT NULL AND start_date IS NULL) AS bad_start_date, min(start_date) AS "
        "first_start, max(start_date) AS last_start, count(*) FILTER (WHERE start_date < period_start OR "
        "start_date > period_end) AS outside_period, count(*) FILTER (WHERE duration_s >= 86400) AS over_24h "
        "FROM j GROUP BY export_id) "
        "SELECT f.export_id, coalesce(records, 0) AS records, coalesce(null_client, 0) AS null_client, "
        "coalesce(null_project, 0) AS null_project, coalesce(null_tags, 0) AS null_tags, "
        "coalesce(null_duration, 0) AS null_duration, coalesce(bad_start_date, 0) AS bad_start_date, "
        "first_start, last_start, coalesce(outside_period, 0) AS outside_period, "
        "coalesce(over_24h, 0) AS over_24h FROM export_files f LEFT JOIN s USING (export_id)")


# Profile of every export file.
EXPORT_PROFILE_SQL = _export_profile_sql()


def _quarantine_sql() -> str:
    parts = []
    for cell in CHECKED_CELLS:
        if cell in ("start_date", "end_date"):
            bad = f"{date_sql(cell)} IS NULL"
        elif cell in ("start_time", "end_time"):
            bad = f"NOT {clock_valid_sql(cell)}"
        else:
            bad = f"{duration_sql(cell)} IS NULL"
        parts.append(f"SELECT export_id, line_no, '{cell}' AS \"column\", {cell} AS raw FROM export_lines "
                     f"WHERE {clean_sql(cell)} IS NOT NULL AND {bad}")
    return " UNION ALL ".join(parts)


# Cells that fail typing.
QUARANTINE_BAD_CELLS_SQL = _quarantine_sql()
