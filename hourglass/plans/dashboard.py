"""The whole time audit: ingest every upload, then all eleven reports for one range.

``write_time_audit`` is the production form: it writes the combined entry
table once, partitioned by start month (which also cuts the lineage of the
ingest), reads it back with the range's months pruned, and writes every
report to its own folder.  ``time_audit`` returns the same eleven outputs
lazily as one long table of (report, JSON row), for callers that want them
in one DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.filters import DateLike
from hourglass.operators.materialize import reuse_once
from hourglass.plans import bars, effort, leaders, monthly, timeline
from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.sources.exports import read_entry_table, write_entry_table
from hourglass.sources.headers import accepted_files, split_by_header
from hourglass.sources.tables import EXPORT_FILES, EXPORT_LINES, EXPORT_TEXTS, read_table
from hourglass.sources.uploads import combine_uploads


def _timeline(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    return timeline.project_timeline(timeline.phase_entries(entries, start, end))


# The eleven reports of the audit, in dashboard order.
REPORTS: dict[str, Callable[[DataFrame, DateLike, DateLike], DataFrame]] = {
    "top_client": leaders.top_client,
    "top_project": leaders.top_project,
    "top_task": leaders.top_task,
    "effort_by_client": effort.effort_by_client,
    "effort_by_project": effort.effort_by_project,
    "effort_by_phase": effort.effort_by_phase,
    "effort_by_task": effort.effort_by_task,
    "monthly_effort": monthly.monthly_effort,
    "hours_by_client": bars.hours_by_client,
    "hours_by_project": bars.hours_by_project,
    "project_timeline": _timeline,
}


def audit_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries of every usable upload in the shape the reports read.

    Files whose header lacks a column that the reports need are left out.

    File order is (source, file id, record number); the source and file id
    together form the ``export_id`` the timeline orders by.
    """
    combined = combine_uploads(
        read_table(spark, tables_dir, EXPORT_LINES),
        accepted_files(read_table(spark, tables_dir, EXPORT_FILES)),
        split_by_header(read_table(spark, tables_dir, EXPORT_TEXTS))[0],
    )
    return combined.select(
        F.struct("source", "file_id").alias("export_id"), F.col("record_no").alias("line_no"),
        "account_id", "client", "project", "description", "tags", "start_date", "duration_s")


def time_audit(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """All eleven reports of [start, end] as one table of (report, JSON row)."""
    out = None
    for name, report in REPORTS.items():
        df = report(entries, start, end)
        rows = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def write_time_audit(
    spark: SparkSession, tables_dir: str, out_dir: str, start: DateLike = AUDIT_START, end: DateLike = AUDIT_END,
) -> dict[str, str]:
    """Write the combined entries and every report under ``out_dir``; return the report folders."""
    entries_dir = os.path.join(out_dir, "entries")
    write_entry_table(audit_entries(spark, tables_dir), entries_dir)
    entries = read_entry_table(spark, entries_dir, start, end)
    paths = {}
    for name, report in REPORTS.items():
        path = os.path.join(out_dir, name)
        report(entries, start, end).write.parquet(path)
        paths[name] = path
    return paths


def time_audit_dashboard_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """All eleven reports of the audit range over every usable upload, as (report, JSON row).

    The typed entries are written once to the shared folder, and each report reads them there.
    """
    return time_audit(reuse_once(audit_entries(spark, tables_dir)), start, end)
