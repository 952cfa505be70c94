"""Missing durations and start times worked out from an entry's other cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.sources.exports import type_entries, write_entry_table
from hourglass.sources.merging import type_dates_by_file_format
from hourglass.sources.tables import EXPORT_LINES, read_table

IDS = ["export_id", "line_no"]


def repair_entries(lines: DataFrame) -> DataFrame:
    """One entry per record, with missing values filled where other cells tell them.

    A missing duration is the time from start to end, a missing start the end
    less the duration, and a missing start date the day of the start so found.
    A start that contradicts the stated date isn't used, and values that are
    there never change.  ``repaired`` names the filled columns.
    """
    typed = type_entries(lines).select(*IDS, "member", "client", "project", "description", "tags", "duration_s")
    dated = type_dates_by_file_format(lines).select(*IDS, "start_date", "start_ts", "end_ts")
    e = typed.join(dated, IDS)
    elapsed = F.when(F.col("end_ts") >= F.col("start_ts"), F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts")))
    e = e.withColumn("begun", F.col("end_ts") - F.make_dt_interval(secs=F.col("duration_s")))
    begun = F.when(F.coalesce(F.col("start_date") == F.to_date("begun"), F.col("start_date").isNull()), F.col("begun"))
    found = {"duration_s": elapsed, "start_date": F.when(F.col("start_ts").isNull(), F.to_date(begun)), "start_ts": begun}
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull() & value.isNotNull(), F.lit(c)) for c, value in found.items()]))
    value = lambda c: F.coalesce(F.col(c), found[c]).alias(c)
    return e.select(*IDS, "member", "client", "project", "description", "tags", value("start_date"), value("start_ts"), value("duration_s"),
                    filled.alias("repaired"))


def repair_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired entries of the stored records."""
    return repair_entries(read_table(spark, tables_dir, EXPORT_LINES))


def write_repaired_entries(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the repaired entries to a new folder, partitioned by start month."""
    write_entry_table(repair_entries_job(spark, tables_dir), path)
