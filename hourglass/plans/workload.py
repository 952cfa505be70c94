"""How work is spread: over clients, members, days, hours and projects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.operators.filters import DateLike, filter_date_range
from hourglass.operators.periods import month_start
from hourglass.operators.scans import running
from hourglass.operators.totals import total_of
from hourglass.plans.check_sql import with_entries
from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.sources.exports import load_entries

BEFORE_START, BEFORE_END = dt.date(2023, 7, 1), dt.date(2024, 6, 30)
WEEK_S, HOURS_OF_WEEK = 7 * 24 * 3600, 7 * 24


def _hours(seconds: Column) -> Column:
    return F.coalesce(seconds, F.lit(0)) / F.lit(3600.0)


def billable_effort_by_client(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Billable, non-billable and unstated hours of each client, and the shares of the first two in their sum."""
    e = filter_date_range(entries, start, end).where("client is not null and duration_s is not null")
    kind = F.when(F.col("billable").isin("Yes", "No"), F.col("billable")).otherwise("")
    seconds = lambda k: F.coalesce(F.sum(F.when(kind == k, F.col("duration_s"))), F.lit(0))
    g = e.groupBy("client").agg(seconds("Yes").alias("yes"), seconds("No").alias("no"), seconds("").alias("unstated"))
    share = lambda c: F.try_divide(F.col(c) * F.lit(100.0), F.col("yes") + F.col("no"))
    return g.select("client", _hours(F.col("yes")).alias("billable_hours"), _hours(F.col("no")).alias("non_billable_hours"),
                    _hours(F.col("unstated")).alias("unstated_hours"), share("yes").alias("billable_pct"), share("no").alias("non_billable_pct"))


def hours_by_member_and_month(entries: DataFrame) -> DataFrame:
    """Entries and hours of each team member in each month of the whole history; a missing member is one group."""
    e = entries.where(F.col("start_date").isNotNull()).withColumn("month_start", month_start())
    return e.groupBy("month_start", "member").agg(F.count("*").alias("entries"), _hours(F.sum("duration_s")).alias("hours"))


def effort_shift_by_project(entries: DataFrame, now: tuple[DateLike, DateLike], before: tuple[DateLike, DateLike]) -> DataFrame:
    """Each project's share of the hours in two periods, and the change in percentage points."""
    within = lambda period: F.col("start_date").between(*[F.lit(d).cast("date") for d in period])
    seconds = lambda period: F.coalesce(F.sum(F.when(within(period), F.col("duration_s"))), F.lit(0))
    e = entries.where(within(now) | within(before)).where("client is not null and project is not null and duration_s is not null")
    g = e.groupBy("client", "project").agg(seconds(now).alias("now"), seconds(before).alias("before"))
    share = lambda c: F.try_divide(F.col(c) * F.lit(100.0), total_of(g, c))
    return g.select("client", "project", _hours(F.col("now")).alias("hours_now"), _hours(F.col("before")).alias("hours_before"),
                    share("now").alias("pct_now"), share("before").alias("pct_before")) \
        .withColumn("change", F.col("pct_now") - F.col("pct_before"))


def project_pauses(entries: DataFrame) -> DataFrame:
    """First and last day, active days, hours and longest pause of each project.

    A pause is the number of days between two days of work; of equal ones the
    first counts.  Entries become days before any sorting.
    """
    e = entries.where("start_date is not null and client is not null and project is not null")
    days = e.groupBy("client", "project", "start_date").agg(F.sum("duration_s").alias("seconds"))
    following = F.lead("start_date").over(Window.partitionBy("client", "project").orderBy("start_date"))
    pause = F.datediff(following, "start_date") - 1
    days = days.withColumn("pause", F.when(pause.isNotNull(), F.struct(pause.alias("days"), (-F.unix_date("start_date")).alias("earliest"))))
    g = days.groupBy("client", "project").agg(
        F.min("start_date").alias("first_day"), F.max("start_date").alias("last_day"), F.count("*").alias("active_days"),
        _hours(F.sum("seconds")).alias("hours"), F.max("pause").alias("pause"))
    return g.select("client", "project", "first_day", "last_day", "active_days", "hours", F.col("pause.days").alias("longest_pause_days"),
                    F.date_from_unix_date(-F.col("pause.earliest")).alias("pause_after"))


def project_switches_by_day(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """How often each member changes between projects within a day, in order of start time and then file order."""
    e = filter_date_range(entries, start, end).where("member is not null and start_ts is not null")
    day = Window.partitionBy("member", "start_date").orderBy("start_ts", "export_id", "line_no")
    pair = F.struct("client", "project")
    e = e.select("member", "start_date", "duration_s", pair.alias("pair"), F.lag(pair).over(day).alias("last"))
    switched = F.col("last").isNotNull() & ~F.col("pair").eqNullSafe(F.col("last"))
    return e.groupBy("member", "start_date").agg(
        F.count("*").alias("entries"), F.count_distinct("pair").alias("projects"), F.count(F.when(switched, 1)).alias("switches"),
        _hours(F.sum("duration_s")).alias("hours"))


def working_hours_pattern(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Hours worked in each clock hour of each weekday, all 168 of them.

    An entry spreads over the hours it runs through.  Whole weeks of a very
    long entry add an hour to every cell, so no entry touches more than 169.
    """
    e = filter_date_range(entries, start, end).where("start_ts is not null and duration_s is not null")
    begin = F.weekday("start_ts") * 86400 + F.hour("start_ts") * 3600 + F.minute("start_ts") * 60 + F.second("start_ts")
    e = e.select(begin.alias("begin"), (F.col("duration_s") % WEEK_S).alias("rest"), F.floor(F.col("duration_s") / WEEK_S).alias("weeks"))
    until = F.col("begin") + F.col("rest")
    cells = e.where("rest > 0").select("*", F.explode(F.sequence(F.floor(F.col("begin") / 3600), F.floor((until - 1) / 3600))).alias("i"))
    inside = F.least(until, (F.col("i") + 1) * 3600) - F.greatest(F.col("begin"), F.col("i") * 3600)
    summed = cells.groupBy((F.col("i") % HOURS_OF_WEEK).alias("id")).agg(F.sum(inside).alias("seconds"))
    whole = F.coalesce(total_of(e, "weeks"), F.lit(0)) * 3600
    return entries.sparkSession.range(HOURS_OF_WEEK).join(summed, "id", "left").select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"),
        _hours(F.coalesce("seconds", F.lit(0)) + whole).alias("hours"))


def double_booked_entries(entries: DataFrame) -> DataFrame:
    """Entries that run while an earlier one of the same member still runs, with the seconds they share."""
    e = entries.where("member is not null and start_ts is not null and duration_s is not null") \
        .select("export_id", "line_no", "member", "start_ts", "duration_s",
                F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("start_ts")).alias("begin"))
    e = running(e, ["member"], ["start_ts", "export_id", "line_no"], maxima={"busy_until": F.col("begin") + F.col("duration_s")})
    shared = F.least("busy_until", F.col("begin") + F.col("duration_s")) - F.col("begin")
    return e.withColumn("overlap_s", F.when(F.col("busy_until").isNotNull(), shared)).where("overlap_s > 0").drop("begin", "busy_until")


def untracked_time_by_day(entries: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Each member's days: first start, last end, and the time between them that entries cover or leave open."""
    e = filter_date_range(entries, start, end).where("member is not null and start_ts is not null and duration_s > 0") \
        .select("member", "start_date", "start_ts", "export_id", "line_no",
                (F.col("start_ts") + F.make_dt_interval(secs=F.col("duration_s"))).alias("end_ts"))
    e = running(e, ["member", "start_date"], ["start_ts", "export_id", "line_no"], maxima={"busy_until": F.col("end_ts")})
    gap = F.greatest(F.lit(0), F.coalesce(F.timestamp_diff("SECOND", F.col("busy_until"), F.col("start_ts")), F.lit(0)))
    days = e.groupBy("member", "start_date").agg(F.min("start_ts").alias("first_start"), F.max("end_ts").alias("last_end"),
                                                 F.sum(gap).alias("untracked_s"), F.max(gap).alias("longest_gap_s"))
    whole = F.timestamp_diff("SECOND", F.col("first_start"), F.col("last_end"))
    return days.select("member", "start_date", "first_start", "last_end", (whole - F.col("untracked_s")).alias("tracked_s"), "untracked_s", "longest_gap_s")


def billable_effort_by_client_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Billable effort of the audit range."""
    return billable_effort_by_client(load_entries(spark, tables_dir), start, end)


def hours_by_member_and_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly hours of every member."""
    return hours_by_member_and_month(load_entries(spark, tables_dir))


def effort_shift_by_project_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of effort from the year before to the audit range."""
    return effort_shift_by_project(load_entries(spark, tables_dir), (AUDIT_START, AUDIT_END), (BEFORE_START, BEFORE_END))


def project_pauses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pauses of every project."""
    return project_pauses(load_entries(spark, tables_dir))


def project_switches_by_day_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Project switches of the audit range."""
    return project_switches_by_day(load_entries(spark, tables_dir), start, end)


def working_hours_pattern_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Working hours of the audit range."""
    return working_hours_pattern(load_entries(spark, tables_dir), start, end)


def double_booked_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double-booked entries of the whole history."""
    return double_booked_entries(load_entries(spark, tables_dir))


def untracked_time_by_day_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Untracked time of the audit range."""
    return untracked_time_by_day(load_entries(spark, tables_dir), start, end)


# Time within each member's day that entries cover or leave open (DuckDB).
UNTRACKED_TIME_BY_DAY_SQL = with_entries(
    "e AS (SELECT member, start_date, start_ts AS s, start_ts + to_seconds(duration_s) AS t FROM ranged "
    "WHERE member IS NOT NULL AND start_ts IS NOT NULL AND duration_s > 0), "
    "g AS (SELECT *, greatest(0, coalesce(date_diff('second', max(t) OVER (PARTITION BY member, start_date ORDER BY s "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s), 0)) AS gap FROM e) "
    "SELECT member, start_date, min(s) AS first_start, max(t) AS last_end, date_diff('second', min(s), max(t)) - sum(gap) AS tracked_s, "
    "sum(gap) AS untracked_s, max(gap) AS longest_gap_s FROM g GROUP BY member, start_date")
