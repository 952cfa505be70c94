"""Monthly effort: how each calendar month's time splits across projects and phases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.phases import phase_of
from hourglass.operators.aggregates import lenient_sum
from hourglass.operators.filters import DateLike, filter_date_range
from hourglass.operators.periods import month_start, monthly_shares
from hourglass.operators.stacking import stack_segments
from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.plans.check_sql import phase_sql, rounded_text_sql, with_entries
from hourglass.sources.exports import load_entries, load_entries_with_account


def monthly_effort(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Percent of each month per (project, client), pairs under 10 % folded; null-strict."""
    return monthly_shares(filter_date_range(entries, start, end), strict=True)


def monthly_effort_skip_nulls(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Monthly effort where null durations are skipped instead of voiding the month."""
    return monthly_shares(filter_date_range(entries, start, end), strict=False)


def monthly_effort_per_account(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Monthly effort computed separately within every account, null durations skipped."""
    return monthly_shares(filter_date_range(entries, start, end), part_cols=["account_id"], strict=False)


def monthly_effort_stacked(monthly: DataFrame) -> DataFrame:
    """Stack each month's rows into one bar, ordered by project then client."""
    return stack_segments(
        monthly.select("month_start", "project", "client", "pct"),
        ["month_start"], ["project", "client"], "pct")


def monthly_hours_by_client(entries: DataFrame) -> DataFrame:
    """Entries and hours per (month, client) over the whole history."""
    e = entries.where(F.col("start_date").isNotNull()).withColumn("month_start", month_start())
    return e.groupBy("month_start", "client").agg(
        F.count(F.lit(1)).alias("entries"),
        (lenient_sum() / F.lit(3600.0)).alias("hours"),
    )


def monthly_phase_share(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Share of each month's phased hours per timeline phase."""
    e = filter_date_range(entries, start, end).where(F.col("duration_s").isNotNull())
    e = e.withColumn("phase", phase_of("tags")).where(F.col("phase").isNotNull())
    g = e.withColumn("month_start", month_start()).groupBy("month_start", "phase").agg(
        F.sum("duration_s").alias("seconds"))
    # At most five phases per month, so this window is tiny.
    total = F.sum("seconds").over(Window.partitionBy("month_start"))
    return g.select(
        "month_start", "phase",
        (F.col("seconds") / F.lit(3600.0)).alias("hours"),
        F.try_divide(F.col("seconds") * F.lit(100.0), total).alias("pct"),
    )


# Jobs over stored tables -------------------------------------------------------


def monthly_effort_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Monthly effort of the audit range."""
    return monthly_effort(load_entries(spark, tables_dir), start, end)


def monthly_effort_skip_nulls_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Monthly effort of the audit range, null durations skipped."""
    return monthly_effort_skip_nulls(load_entries(spark, tables_dir), start, end)


def monthly_effort_per_account_job(
    spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END,
) -> DataFrame:
    """Monthly effort of every account in the audit range."""
    return monthly_effort_per_account(load_entries_with_account(spark, tables_dir), start, end)


def monthly_effort_stacked_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Stacked monthly effort bars of the audit range."""
    return monthly_effort_stacked(monthly_effort_skip_nulls_job(spark, tables_dir, start, end))


def monthly_hours_by_client_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly hours per client over the whole history."""
    return monthly_hours_by_client(load_entries(spark, tables_dir))


def monthly_phase_share_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Monthly phase shares of the audit range."""
    return monthly_phase_share(load_entries(spark, tables_dir), start, end)


# Check SQL (DuckDB) -----------------------------------------------------------


def monthly_sql(strict: bool, part: str = "") -> str:
    p = f"{part}, " if part else ""
    if strict:
        pair_sum = "CASE WHEN count(*) = count(d) THEN sum(d) END"
        month_sum = "CASE WHEN count(*) = count(s) THEN sum(s) END"
        nonnull = ""
    else:
        pair_sum = "sum(d)"
        month_sum = "sum(s)"
        nonnull = "AND duration_s IS NOT NULL"
    return with_entries(
        f"b AS (SELECT {p}CAST(date_trunc('month', start_date) AS DATE) AS month_start, project, client, "
        f"duration_s AS d FROM ranged WHERE client IS NOT NULL AND project IS NOT NULL {nonnull}), "
        f"pr AS (SELECT {p}month_start, project, client, {pair_sum} AS s FROM b GROUP BY ALL), "
        f"t AS (SELECT {p}month_start, {month_sum} AS tot FROM pr GROUP BY ALL), "
        f"f AS (SELECT {p}month_start, CASE WHEN 100 * s < 10 * tot THEN 'Other' ELSE project END AS project, "
        "CASE WHEN 100 * s < 10 * tot THEN 'Other' ELSE client END AS client, "
        f"CASE WHEN tot <> 0 THEN 100.0 * s / tot END AS pct FROM pr JOIN t USING ({p}month_start)), "
        f"o AS (SELECT {p}month_start, project, client, CASE WHEN count(*) = count(pct) THEN sum(pct) END AS pct "
        "FROM f GROUP BY ALL) "
        f"SELECT {p}month_start, strftime(month_start, '%Y') || '-' || CAST(month(month_start) AS VARCHAR) "
        "AS year_month, project, client, pct, "
        "'Project: ' || project || '<br>Client: ' || client || '<br>Effort: ' || "
        f"{rounded_text_sql('pct')} || '%' AS detail FROM o",
        with_account=bool(part), per_request=(part == "request_id"))


# Monthly effort percentages per (project, client).
MONTHLY_EFFORT_SQL = monthly_sql(strict=True)
MONTHLY_EFFORT_SKIP_NULLS_SQL = monthly_sql(strict=False)
MONTHLY_EFFORT_PER_ACCOUNT_SQL = monthly_sql(strict=False, part="account_id")

# Stacked monthly effort bars.
MONTHLY_EFFORT_STACKED_SQL = (
    f"WITH m AS ({MONTHLY_EFFORT_SKIP_NULLS_SQL}) "
    "SELECT month_start, project, client, pct, "
    "sum(pct) OVER w - pct AS lower, sum(pct) OVER w AS upper, "
    "sum(pct) OVER (PARTITION BY month_start) AS bar_total FROM m "
    "WINDOW w AS (PARTITION BY month_start ORDER BY project, client "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")

# Entries and hours per (month, client) over the whole history.
MONTHLY_HOURS_BY_CLIENT_SQL = with_entries(
    "SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, client, count(*) AS entries, "
    "coalesce(sum(duration_s), 0) / 3600.0 AS hours FROM entries WHERE start_date IS NOT NULL GROUP BY ALL")

# Share of each month's phased hours per phase.
MONTHLY_PHASE_SHARE_SQL = with_entries(
    f"p AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, {phase_sql()} AS phase, "
    "duration_s FROM ranged WHERE duration_s IS NOT NULL), "
    "g AS (SELECT month_start, phase, sum(duration_s) AS s FROM p WHERE phase IS NOT NULL "
    "GROUP BY month_start, phase) "
    "SELECT month_start, phase, s / 3600.0 AS hours, "
    "100.0 * s / nullif(sum(s) OVER (PARTITION BY month_start), 0) AS pct FROM g")
