"""Repairs across the files of an export: one date format per file, and overlapping files merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.cells import clean_cell, clock_seconds, timestamp_from_parts
from hourglass.sources.exports import RAW_CELLS, type_entries, write_entry_table
from hourglass.sources.tables import EXPORT_FILES, EXPORT_LINES, read_table

#: Date formats of exports in the order of preference, with the text they need and Spark's pattern.
DATE_FORMATS = {
    "month/day/year": (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    "day/month/year": (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    "year-month-day": (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
}


def _date(cell: Column, date_format: str) -> Column:
    text, pattern = DATE_FORMATS[date_format]
    return F.when(cell.rlike(text), F.try_to_date(cell, pattern))


def type_dates_by_file_format(lines: DataFrame) -> DataFrame:
    """Dates of every record, read in the format that most date cells of its file are valid in."""
    cells = lines.select("export_id", "line_no", clean_cell("start_date").alias("s"), clean_cell("end_date").alias("e"), "start_time", "end_time")
    names = list(DATE_FORMATS)
    valid = [(F.count(_date(F.col("s"), f)) + F.count(_date(F.col("e"), f))).alias(f"n{i}") for i, f in enumerate(names)]
    most = F.greatest("n0", "n1", "n2")
    chosen = F.when(F.col("n0") == most, names[0]).when(F.col("n1") == most, names[1]).otherwise(names[2])
    files = cells.groupBy("export_id").agg(*valid).select(F.col("export_id").alias("file_id"), chosen.alias("date_format"))
    read = lambda c: F.coalesce(*[F.when(F.col("date_format") == f, _date(F.col(c), f)) for f in names])
    dated = cells.join(files, F.col("export_id").eqNullSafe(F.col("file_id"))) \
        .select("export_id", "line_no", "date_format", "start_time", "end_time", read("s").alias("start_date"), read("e").alias("end_date"))
    at = lambda side: timestamp_from_parts(F.col(f"{side}_date"), clock_seconds(f"{side}_time")).alias(f"{side}_ts")
    return dated.select("export_id", "line_no", "date_format", "start_date", at("start"), "end_date", at("end"))


def merge_overlapping_exports(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed entries of every account with records that several of its files hold counted once.

    Of equal records, those in the file that holds most of them stay (the
    lowest export_id on a tie), so true repeats inside a file are kept.
    Records are compared by a digest of their raw cells.  They are typed first and then
    moved once, to the equal records of their account.
    """
    cells = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_CELLS])), 256))
    owned = lines.withColumn("cells", cells).join(files.select("export_id", "account_id"), "export_id")
    equal = Window.partitionBy("account_id", "cells")
    in_file = F.count(F.lit(1)).over(equal.orderBy("export_id").rangeBetween(Window.currentRow, Window.currentRow))
    held = type_entries(owned, ("export_id", "line_no", "account_id", "cells")).withColumn("held", in_file)
    most = F.max(F.struct("held", (-F.col("export_id")).alias("first"))).over(equal)["first"]
    typed = held.withColumn("first", most).where(F.col("export_id") == -F.col("first"))
    return typed.select("export_id", "line_no", "account_id", "member", "client", "project", "description", "billable", "tags",
                        "start_date", "start_ts", "duration_s")


def type_dates_by_file_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates of the stored records in their files' formats."""
    return type_dates_by_file_format(read_table(spark, tables_dir, EXPORT_LINES))


def merge_overlapping_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged entries of the stored exports."""
    return merge_overlapping_exports(read_table(spark, tables_dir, EXPORT_LINES), read_table(spark, tables_dir, EXPORT_FILES))


def write_merged_entries(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the merged entries to a new folder, partitioned by start month."""
    write_entry_table(merge_overlapping_exports_job(spark, tables_dir), path)
