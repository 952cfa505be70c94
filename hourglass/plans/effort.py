"""Effort shares: how logged time splits across clients, projects, tags and tasks.

Small categories (3 % of the hours or less) are folded into "Other".  Every
report here is aggregate-first: entries are reduced to one row per category
before any total, fold or share is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.phases import phase_of, phase_rank
from hourglass.operators.filters import DateLike, filter_date_range
from hourglass.operators.lumping import OTHER, effort_shares, lump_entries
from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.plans.check_sql import phase_sql, with_entries
from hourglass.sources.exports import load_entries, load_entries_with_account


def effort_by(entries: DataFrame, key: str, start: DateLike, end: DateLike, **kwargs) -> DataFrame:
    """Hours, rounded hours and share per folded ``key`` label in [start, end]."""
    return effort_shares(filter_date_range(entries, start, end), key, **kwargs)


def effort_by_client(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Effort share per client."""
    return effort_by(entries, "client", start, end)


def effort_by_project(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Effort share per project name, pooled across clients."""
    return effort_by(entries, "project", start, end)


def effort_by_phase(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Effort share per raw tag string, with no recoding."""
    return effort_by(entries, "tags", start, end)


def effort_by_task(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Effort share per task description; entries without one are dropped."""
    return effort_by(entries, "description", start, end)


def effort_by_task_missing_as_other(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Effort share per task where a missing description counts as "Other"."""
    e = entries.withColumn("description", F.coalesce(F.col("description"), F.lit(OTHER)))
    return effort_by(e, "description", start, end)


def effort_share_keep_lone(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Project shares under the older rule: a single small project keeps its name."""
    return effort_by(entries, "project", start, end, keep_lone=True)


def effort_by_client_per_account(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Client effort shares computed separately within every account."""
    return effort_by(entries, "client", start, end, part_cols=["account_id"])


def effort_by_timeline_phase(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Share of hours per timeline phase (recoded tags), without folding or rounding."""
    e = filter_date_range(entries, start, end).where(F.col("duration_s").isNotNull())
    e = e.withColumn("phase", phase_of("tags")).where(F.col("phase").isNotNull())
    g = e.groupBy("phase").agg(F.sum("duration_s").alias("seconds"))
    # At most five phases, so one window over them is cheap.
    total = F.sum("seconds").over(Window.partitionBy())
    return g.select(
        "phase",
        phase_rank("phase").alias("phase_rank"),
        (F.col("seconds") / F.lit(3600.0)).alias("hours"),
        F.try_divide(F.col("seconds") * F.lit(100.0), total).alias("pct"),
    )


def lump_client_entries(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Every entry of [start, end] labelled with its client or "Other"."""
    e = lump_entries(filter_date_range(entries, start, end), "client")
    return e.select("export_id", "line_no", "client", "duration_s", "label")


# Jobs over stored tables -------------------------------------------------------


def effort_by_client_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Client effort shares of the audit range."""
    return effort_by_client(load_entries(spark, tables_dir), start, end)


def effort_by_project_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Project effort shares of the audit range."""
    return effort_by_project(load_entries(spark, tables_dir), start, end)


def effort_by_phase_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Raw-tag effort shares of the audit range."""
    return effort_by_phase(load_entries(spark, tables_dir), start, end)


def effort_by_task_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Task effort shares of the audit range."""
    return effort_by_task(load_entries(spark, tables_dir), start, end)


def effort_by_task_missing_as_other_job(
    spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END,
) -> DataFrame:
    """Task effort shares with missing descriptions counted as "Other"."""
    return effort_by_task_missing_as_other(load_entries(spark, tables_dir), start, end)


def effort_share_keep_lone_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Project effort shares under the keep-lone folding rule."""
    return effort_share_keep_lone(load_entries(spark, tables_dir), start, end)


def effort_by_client_per_account_job(
    spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END,
) -> DataFrame:
    """Client effort shares of every account."""
    return effort_by_client_per_account(load_entries_with_account(spark, tables_dir), start, end)


def effort_by_timeline_phase_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Hours per timeline phase in the audit range."""
    return effort_by_timeline_phase(load_entries(spark, tables_dir), start, end)


def lump_entries_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Entries of the audit range labelled with their client or "Other"."""
    return lump_client_entries(load_entries(spark, tables_dir), start, end)


# Check SQL (DuckDB) -----------------------------------------------------------


def shares_sql(key: str, keep_lone: bool = False, missing_as_other: bool = False, part: str = "") -> str:
    k = f"coalesce({key}, 'Other')" if missing_as_other else key
    p = f"{part}, " if part else ""
    on = f"USING ({part})" if part else "ON TRUE"
    over = f"PARTITION BY {part}" if part else ""
    small = "100 * s <= 3 * tot"
    fold = f"({small} AND n_small > 1)" if keep_lone else small
    return with_entries(
        f"b AS (SELECT {p}{k} AS k, duration_s AS d FROM ranged WHERE duration_s IS NOT NULL "
        f"AND {k} IS NOT NULL), "
        f"g AS (SELECT {p}k, sum(d) AS s FROM b GROUP BY ALL), "
        f"t AS (SELECT {p}sum(s) AS tot FROM g GROUP BY ALL), "
        f"gt AS (SELECT g.*, t.tot FROM g JOIN t {on}), "
        f"n AS (SELECT {p}count(*) FILTER (WHERE {small}) AS n_small FROM gt GROUP BY ALL), "
        f"l AS (SELECT {p}CASE WHEN {fold} THEN 'Other' ELSE k END AS label, s FROM gt JOIN n {on}), "
        f"o AS (SELECT {p}label, sum(s) / 3600.0 AS hours, round_even(sum(s) / 3600.0, 0) AS hours_rounded "
        "FROM l GROUP BY ALL) "
        f"SELECT {p}label, hours, hours_rounded, "
        f"100 * hours_rounded / nullif(sum(hours_rounded) OVER ({over}), 0) AS pct FROM o",
        with_account=bool(part), per_request=(part == "request_id"))


# Effort shares per folded label.
EFFORT_BY_CLIENT_SQL = shares_sql("client")
EFFORT_BY_PROJECT_SQL = shares_sql("project")
EFFORT_BY_PHASE_SQL = shares_sql("tags")
EFFORT_BY_TASK_SQL = shares_sql("description")
EFFORT_BY_TASK_MISSING_AS_OTHER_SQL = shares_sql("description", missing_as_other=True)
EFFORT_SHARE_KEEP_LONE_SQL = shares_sql("project", keep_lone=True)
EFFORT_BY_CLIENT_PER_ACCOUNT_SQL = shares_sql("client", part="account_id")

# Hours and share per timeline phase.
EFFORT_BY_TIMELINE_PHASE_SQL = with_entries(
    f"p AS (SELECT {phase_sql()} AS phase, duration_s FROM ranged WHERE duration_s IS NOT NULL), "
    "g AS (SELECT phase, sum(duration_s) AS s FROM p WHERE phase IS NOT NULL GROUP BY phase) "
    "SELECT phase, CAST(list_position(['Project planning', 'Analysis', 'Manuscript preparation', "
    "'Revisions', 'Re-analysis'], phase) AS INTEGER) AS phase_rank, s / 3600.0 AS hours, "
    "100.0 * s / nullif(sum(s) OVER (), 0) AS pct FROM g")

# Every in-range entry with its client or "Other".
LUMP_ENTRIES_SQL = with_entries(
    "b AS (SELECT export_id, line_no, client, duration_s FROM ranged WHERE duration_s IS NOT NULL "
    "AND client IS NOT NULL), "
    "w AS (SELECT client, sum(duration_s) AS s FROM b GROUP BY client), "
    "t AS (SELECT sum(s) AS tot FROM w) "
    "SELECT b.export_id, b.line_no, b.client, b.duration_s, "
    "CASE WHEN 100 * w.s > 3 * t.tot THEN b.client ELSE 'Other' END AS label "
    "FROM b JOIN w USING (client), t")
