"""Ranked hour bars per client and per project.

Bars are labelled by the wrapped name, folded into "Other" when their pooled
weight is 3 % of the hours or less, and ranked by the median hours of their
rows (rank 1 is the bottom bar).  Null names count in the total and are
dropped only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.labels import wrap_greedy
from hourglass.operators.aggregates import sum_seconds
from hourglass.operators.filters import DateLike, filter_date_range
from hourglass.operators.lumping import OTHER, is_large
from hourglass.operators.periods import rounded_text
from hourglass.operators.ranking import rank_labels_by_median
from hourglass.operators.stacking import stack_segments
from hourglass.operators.totals import total_of
from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.plans.check_sql import rounded_text_sql, with_entries, wrap_sql
from hourglass.sources.exports import load_entries, load_entries_with_account

CLIENT_WIDTH = 15
PROJECT_WIDTH = 45


def _bars(
    entries: DataFrame,
    keys: Sequence[str],
    label_of: str,
    width: int,
    part_cols: Sequence[str],
    percent: float,
    duration: str = "duration_s",
) -> DataFrame:
    g = sum_seconds(entries, [*part_cols, *keys], col=duration)
    g = g.withColumn("_wrapped", wrap_greedy(label_of, width))
    total = total_of(g, "seconds", part_cols)
    weight = F.sum("seconds").over(Window.partitionBy(*part_cols, "_wrapped"))
    label = (F.when(F.col("_wrapped").isNull(), F.lit(None).cast("string"))
             .when(is_large(weight, total, percent), F.col("_wrapped"))
             .otherwise(F.lit(OTHER)))
    g = g.withColumn("label", label)
    survives = F.lit(True)
    for k in keys:
        survives = survives & F.col(k).isNotNull()
    g = g.withColumn("_survives", survives)
    ranks = rank_labels_by_median(g, "label", "seconds", part_cols, survives="_survives")
    kept = g.where(F.col("_survives")).join(ranks, [*part_cols, "label"])
    return kept.withColumn("hours", F.col("seconds") / F.lit(3600.0))


def client_bars(
    entries: DataFrame, part_cols: Sequence[str] = (), width: int = CLIENT_WIDTH, percent: float = 3,
    duration: str = "duration_s",
) -> DataFrame:
    """One bar row per (partition, client) from entries or from pre-summed ``duration`` rows."""
    bars = _bars(entries, ["client"], "client", width, part_cols, percent, duration)
    detail = F.concat(F.lit("<br>Client: "), F.col("client"), F.lit("<br>Hours: "), rounded_text(F.col("hours")))
    return bars.select(*part_cols, "client", "hours", "label", "label_rank", detail.alias("detail"))


def hours_by_client(
    entries: DataFrame, start: DateLike, end: DateLike, part_cols: Sequence[str] = (),
    width: int = CLIENT_WIDTH, percent: float = 3,
) -> DataFrame:
    """One bar row per client: hours, folded label and the label's rank."""
    return client_bars(filter_date_range(entries, start, end), part_cols, width, percent)


def hours_by_project(
    entries: DataFrame, start: DateLike, end: DateLike, part_cols: Sequence[str] = (),
    width: int = PROJECT_WIDTH, percent: float = 3,
) -> DataFrame:
    """One bar row per (client, project); labels pool a project name across clients."""
    bars = _bars(filter_date_range(entries, start, end), ["client", "project"], "project", width, part_cols, percent)
    detail = F.concat(
        F.lit("<br>Client: "), F.col("client"), F.lit("<br>Project: "), F.col("project"),
        F.lit("<br>Hours: "), rounded_text(F.col("hours")))
    return bars.select(*part_cols, "client", "project", "hours", "label", "label_rank", detail.alias("detail"))


def client_bars_stacked(bars: DataFrame) -> DataFrame:
    """Stack client rows sharing a bar label; the "Other" bar adds up all folded clients."""
    return stack_segments(bars.select("client", "label", "label_rank", "hours"), ["label"], ["client"], "hours")


def project_bars_stacked(bars: DataFrame) -> DataFrame:
    """Stack (client, project) rows sharing a project bar label."""
    return stack_segments(
        bars.select("client", "project", "label", "label_rank", "hours"), ["label"], ["client", "project"], "hours")


# Jobs over stored tables -------------------------------------------------------


def hours_by_client_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Client hour bars of the audit range."""
    return hours_by_client(load_entries(spark, tables_dir), start, end)


def hours_by_project_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Project hour bars of the audit range."""
    return hours_by_project(load_entries(spark, tables_dir), start, end)


def client_bars_stacked_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Stacked client bars of the audit range."""
    return client_bars_stacked(hours_by_client_job(spark, tables_dir, start, end))


def project_bars_stacked_job(spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Stacked project bars of the audit range."""
    return project_bars_stacked(hours_by_project_job(spark, tables_dir, start, end))


def hours_by_client_per_account_job(
    spark: SparkSession, tables_dir: str, start=AUDIT_START, end=AUDIT_END,
) -> DataFrame:
    """Client hour bars of every account."""
    return hours_by_client(load_entries_with_account(spark, tables_dir), start, end, part_cols=["account_id"])


# Check SQL (DuckDB) -----------------------------------------------------------


def _bars_sql(keys: str, name: str, width: int, part: str = "") -> str:
    p = f"{part}, " if part else ""
    on = f"USING ({part})" if part else "ON TRUE"
    over = f"PARTITION BY {part}" if part else ""
    survives = " AND ".join(f"{k} IS NOT NULL" for k in keys.split(", "))
    return with_entries(
        f"g AS (SELECT {p}{keys}, coalesce(sum(duration_s), 0) AS s FROM ranged GROUP BY ALL), "
        f"t AS (SELECT {p}sum(s) AS tot FROM g GROUP BY ALL), "
        f"w AS (SELECT g.*, t.tot, {wrap_sql(name, width)} AS wrapped FROM g JOIN t {on}), "
        f"lw AS (SELECT *, sum(s) OVER (PARTITION BY {p}wrapped) AS weight FROM w), "
        "lab AS (SELECT *, CASE WHEN wrapped IS NULL THEN NULL WHEN 100 * weight > 3 * tot THEN wrapped "
        f"ELSE 'Other' END AS label, ({survives}) AS survives FROM lw), "
        f"med AS (SELECT {p}label, median(s) AS md FROM lab WHERE label IS NOT NULL GROUP BY ALL "
        "HAVING bool_or(survives)), "
        f"rk AS (SELECT {p}label, CAST(row_number() OVER ({over} ORDER BY md, label = 'Other', label) "
        "AS INTEGER) AS label_rank FROM med) "
        f"SELECT {p}{keys}, s / 3600.0 AS hours, label, label_rank, s FROM lab JOIN rk USING ({p}label) "
        "WHERE survives",
        with_account=bool(part), per_request=(part == "request_id"))


def client_bars_sql(part: str = "") -> str:
    p = f"{part}, " if part else ""
    return (f"SELECT {p}client, hours, label, label_rank, '<br>Client: ' || client || '<br>Hours: ' || "
            f"{rounded_text_sql('s / 3600.0')} AS detail FROM ({_bars_sql('client', 'client', CLIENT_WIDTH, part)})")


# Client hour bars with folded labels and ranks.
HOURS_BY_CLIENT_SQL = client_bars_sql()
HOURS_BY_CLIENT_PER_ACCOUNT_SQL = client_bars_sql("account_id")

# Project hour bars with labels pooled across clients.
HOURS_BY_PROJECT_SQL = (
    "SELECT client, project, hours, label, label_rank, '<br>Client: ' || client || '<br>Project: ' || "
    f"project || '<br>Hours: ' || {rounded_text_sql('s / 3600.0')} AS detail "
    f"FROM ({_bars_sql('client, project', 'project', PROJECT_WIDTH)})")

# Stacked bars.
CLIENT_BARS_STACKED_SQL = (
    f"WITH b AS ({HOURS_BY_CLIENT_SQL}) SELECT client, label, label_rank, hours, "
    "sum(hours) OVER w - hours AS lower, sum(hours) OVER w AS upper, "
    "sum(hours) OVER (PARTITION BY label) AS bar_total FROM b "
    "WINDOW w AS (PARTITION BY label ORDER BY client ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
PROJECT_BARS_STACKED_SQL = (
    f"WITH b AS ({HOURS_BY_PROJECT_SQL}) SELECT client, project, label, label_rank, hours, "
    "sum(hours) OVER w - hours AS lower, sum(hours) OVER w AS upper, "
    "sum(hours) OVER (PARTITION BY label) AS bar_total FROM b "
    "WINDOW w AS (PARTITION BY label ORDER BY client, project "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
