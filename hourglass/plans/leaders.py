"""Leaders: the client, project or task with the most logged hours.

The plain leaders follow the audit's strict rule: a group's total is null when
any of its entries lacks a duration, and one null total voids the result.
The ``*_skip_nulls`` and per-partition variants add only known durations.
All tied leaders are returned, compared in whole seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.aggregates import (
    lenient_sum,
    sum_seconds,
    sum_seconds_strict,
    top_with_ties,
    top_with_ties_by,
)
from hourglass.operators.filters import DateLike, filter_date_range, trailing_year
from hourglass.plans.check_sql import with_entries
from hourglass.plans.params import (
    AUDIT_END,
    AUDIT_START,
    ROLLING_FIRST_AS_OF,
    ROLLING_LAST_AS_OF,
    TRAILING_AS_OF,
)
from hourglass.sources.exports import load_entries, load_entries_with_account

# Dimensions of the leader boxes: the column and whether null values are dropped first.
DIMENSIONS = (("client", False), ("project", False), ("description", True))


def _hours(df: DataFrame, label: str) -> DataFrame:
    return df.select(label, (F.col("seconds") / F.lit(3600.0)).alias("hours"))


def top_by(entries: DataFrame, key: str, start: DateLike, end: DateLike, drop_null_key: bool = False) -> DataFrame:
    """Leader(s) of ``key`` in [start, end], voided by any null group total."""
    e = filter_date_range(entries, start, end)
    if drop_null_key:
        e = e.where(F.col(key).isNotNull())
    return _hours(top_with_ties(sum_seconds_strict(e, [key])), key)


def top_client(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Client(s) with the most hours; a null client is a group and can win."""
    return top_by(entries, "client", start, end)


def top_project(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Project name(s) with the most hours, pooled across clients."""
    return top_by(entries, "project", start, end)


def top_task(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Task description(s) with the most hours; null descriptions are dropped first."""
    return top_by(entries, "description", start, end, drop_null_key=True)


def leaders_by_dimension(entries: DataFrame, part_cols: Sequence[str] = ()) -> DataFrame:
    """Leading client, project and description per partition, null durations skipped.

    One scan feeds all three dimensions through grouping sets: Spark expands
    each row once per dimension inside the partial aggregation, so nothing is
    shuffled before it is reduced.  Returns ``*part_cols, dimension, label,
    hours`` with all ties.
    """
    sets = [[*part_cols, dim] for dim, _ in DIMENSIONS]
    cols = [*part_cols, *[dim for dim, _ in DIMENSIONS]]
    g = entries.groupingSets(sets, *cols).agg(
        lenient_sum().alias("seconds"),
        *[F.grouping(dim).alias(f"_grp_{dim}") for dim, _ in DIMENSIONS],
    )
    dim_col = None
    label_col = None
    for dim, _ in DIMENSIONS:
        cond = F.col(f"_grp_{dim}") == 0
        dim_col = F.when(cond, F.lit(dim)) if dim_col is None else dim_col.when(cond, F.lit(dim))
        label_col = F.when(cond, F.col(dim)) if label_col is None else label_col.when(cond, F.col(dim))
    g = g.select(*part_cols, dim_col.alias("dimension"), label_col.alias("label"), "seconds")
    for dim, drop_null in DIMENSIONS:
        if drop_null:
            g = g.where(~((F.col("dimension") == dim) & F.col("label").isNull()))
    best = top_with_ties_by(g, [*part_cols, "dimension"])
    return best.select(*part_cols, "dimension", "label", (F.col("seconds") / F.lit(3600.0)).alias("hours"))


def top_leaders_skip_nulls(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Leading client, project and task in [start, end], skipping null durations."""
    return leaders_by_dimension(filter_date_range(entries, start, end))


def yearly_leaders(entries: DataFrame) -> DataFrame:
    """Leading client, project and task of every calendar year present."""
    e = entries.where(F.col("start_date").isNotNull()).withColumn("year", F.year("start_date"))
    return leaders_by_dimension(e, ["year"])


def top_client_by(entries: DataFrame, part_cols: Sequence[str], start: DateLike, end: DateLike) -> DataFrame:
    """Per partition, the client(s) with the most hours, null durations skipped."""
    e = filter_date_range(entries, start, end)
    g = sum_seconds(e, [*part_cols, "client"])
    return top_with_ties_by(g, part_cols).select(
        *part_cols, "client", (F.col("seconds") / F.lit(3600.0)).alias("hours"))


def rolling_year_top_client(entries: DataFrame, first_as_of: DateLike, last_as_of: DateLike) -> DataFrame:
    """For every month end in [first_as_of, last_as_of], the top client of the trailing year.

    Entries are first reduced to one row per (client, day).  Each day row then
    belongs to at most thirteen month ends, which it is expanded to, so the
    work grows with the days of history, not with entries times windows.
    """
    daily = sum_seconds(entries.where(F.col("start_date").isNotNull()), ["client", "start_date"])
    month_end = F.last_day(F.add_months(F.trunc("start_date", "month"), F.col("_k")))
    lo = F.lit(str(first_as_of)).cast("date")
    hi = F.lit(str(last_as_of)).cast("date")
    spread = (daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("_k"))
              .withColumn("as_of", month_end)
              .where(F.col("as_of").between(lo, hi)
                     & (F.add_months("as_of", -12) <= F.col("start_date"))
                     & (F.col("as_of") >= F.col("start_date"))))
    per = spread.groupBy("as_of", "client").agg(F.sum("seconds").alias("seconds"))
    return top_with_ties_by(per, ["as_of"]).select(
        "as_of", "client", (F.col("seconds") / F.lit(3600.0)).alias("hours"))


# Jobs over stored tables -------------------------------------------------------


def top_client_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Top client(s) of the audit range."""
    return top_client(load_entries(spark, tables_dir), start, end)


def top_project_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Top project(s) of the audit range."""
    return top_project(load_entries(spark, tables_dir), start, end)


def top_task_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Top task description(s) of the audit range."""
    return top_task(load_entries(spark, tables_dir), start, end)


def top_leaders_skip_nulls_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Leading client, project and task of the audit range, null durations skipped."""
    return top_leaders_skip_nulls(load_entries(spark, tables_dir), start, end)


def trailing_year_top_client_job(spark: SparkSession, tables_dir: str, as_of=TRAILING_AS_OF) -> DataFrame:
    """The default view: top client of the year ending on ``as_of``."""
    start, end = trailing_year(as_of)
    return top_client(load_entries(spark, tables_dir), start, end)


def rolling_year_top_client_job(
    spark: SparkSession, tables_dir: str, first_as_of=ROLLING_FIRST_AS_OF, last_as_of=ROLLING_LAST_AS_OF,
) -> DataFrame:
    """Top client of the trailing year at every month end."""
    return rolling_year_top_client(load_entries(spark, tables_dir), first_as_of, last_as_of)


def yearly_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading client, project and task of every year in the history."""
    return yearly_leaders(load_entries(spark, tables_dir))


def top_client_per_account_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Top client(s) of every account over its own files."""
    return top_client_by(load_entries_with_account(spark, tables_dir), ["account_id"], start, end)


def top_client_per_member_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Top client(s) of every team member; entries without a member are left out."""
    e = load_entries(spark, tables_dir).where(F.col("member").isNotNull())
    return top_client_by(e, ["member"], start, end)


# Check SQL (DuckDB) -----------------------------------------------------------


def _strict_top_sql(key: str, drop_null: bool = False, start=AUDIT_START, end=AUDIT_END) -> str:
    where = f"WHERE {key} IS NOT NULL" if drop_null else ""
    return with_entries(
        f"g AS (SELECT {key}, CASE WHEN count(*) = count(duration_s) THEN sum(duration_s) END AS s "
        f"FROM ranged {where} GROUP BY {key}) "
        f"SELECT {key}, s / 3600.0 AS hours FROM g "
        "WHERE (SELECT count(*) FROM g WHERE s IS NULL) = 0 AND s = (SELECT max(s) FROM g)",
        start, end)


def _dimension_groups_sql(part: str = "", source: str = "ranged") -> str:
    p = f"{part}, " if part else ""
    return (
        f"g AS (SELECT {p}'client' AS dimension, client AS label, coalesce(sum(duration_s), 0) AS s "
        f"FROM {source} GROUP BY ALL "
        f"UNION ALL SELECT {p}'project', project, coalesce(sum(duration_s), 0) FROM {source} GROUP BY ALL "
        f"UNION ALL SELECT {p}'description', description, coalesce(sum(duration_s), 0) FROM {source} "
        "WHERE description IS NOT NULL GROUP BY ALL) ")


# Leader(s) of each dimension, voided by a null group total.
TOP_CLIENT_SQL = _strict_top_sql("client")
TOP_PROJECT_SQL = _strict_top_sql("project")
TOP_TASK_SQL = _strict_top_sql("description", drop_null=True)

# Leaders of the year ending 2025-12-31.
TRAILING_YEAR_TOP_CLIENT_SQL = _strict_top_sql("client", start="2024-12-31", end="2025-12-31")

# Leaders per dimension with null durations skipped.
TOP_LEADERS_SKIP_NULLS_SQL = with_entries(
    _dimension_groups_sql()
    + "SELECT dimension, label, s / 3600.0 AS hours FROM g "
    "WHERE s = (SELECT max(s) FROM g g2 WHERE g2.dimension = g.dimension)")

# Leaders per calendar year and dimension.
YEARLY_LEADERS_SQL = with_entries(
    "y AS (SELECT *, CAST(year(start_date) AS INTEGER) AS year FROM entries WHERE start_date IS NOT NULL), "
    + _dimension_groups_sql("year", "y")
    + "SELECT year, dimension, label, s / 3600.0 AS hours FROM g "
    "WHERE s = (SELECT max(s) FROM g g2 WHERE g2.dimension = g.dimension AND g2.year = g.year)")

# Top client of the trailing year at every month end from 2023-12-31 to 2025-12-31.
ROLLING_YEAR_TOP_CLIENT_SQL = with_entries(
    "m AS (SELECT CAST(last_day(d) AS DATE) AS as_of "
    "FROM range(DATE '2023-12-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)), "
    "g AS (SELECT m.as_of, e.client, coalesce(sum(e.duration_s), 0) AS s FROM m JOIN entries e "
    "ON e.start_date BETWEEN CAST(m.as_of - INTERVAL 1 YEAR AS DATE) AND m.as_of GROUP BY ALL) "
    "SELECT as_of, client, s / 3600.0 AS hours FROM g "
    "WHERE s = (SELECT max(s) FROM g g2 WHERE g2.as_of = g.as_of)")

# Top client per account, null durations skipped.
TOP_CLIENT_PER_ACCOUNT_SQL = with_entries(
    "g AS (SELECT account_id, client, coalesce(sum(duration_s), 0) AS s FROM ranged GROUP BY ALL) "
    "SELECT account_id, client, s / 3600.0 AS hours FROM g "
    "WHERE s = (SELECT max(s) FROM g g2 WHERE g2.account_id = g.account_id)",
    with_account=True)

# Top client per team member, null durations skipped.
TOP_CLIENT_PER_MEMBER_SQL = with_entries(
    "g AS (SELECT member, client, coalesce(sum(duration_s), 0) AS s FROM ranged "
    "WHERE member IS NOT NULL GROUP BY ALL) "
    "SELECT member, client, s / 3600.0 AS hours FROM g "
    "WHERE s = (SELECT max(s) FROM g g2 WHERE g2.member = g.member)")
