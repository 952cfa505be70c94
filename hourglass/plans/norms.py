"""Projects measured against what their phases typically take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.phases import phase_of
from hourglass.operators.ranking import exact_medians
from hourglass.plans.check_sql import phase_sql, with_entries
from hourglass.sources.exports import load_entries

PROJECT = ["client", "project"]


def phase_hours_against_norm(entries: DataFrame) -> DataFrame:
    """Hours of every project's phases, their share in the project, and their ratio to the phase's median over all projects."""
    e = entries.withColumn("phase", phase_of("tags")).where(
        "phase is not null and start_date is not null and client is not null and project is not null and duration_s is not null")
    spent = e.groupBy(*PROJECT, "phase").agg(F.sum("duration_s").alias("seconds"))
    whole = spent.groupBy(*PROJECT).agg(F.sum("seconds").alias("whole"))
    typical = exact_medians(spent, ["phase"], "seconds")  # at most five rows
    hours = F.col("seconds") / F.lit(3600.0)
    return spent.join(whole, PROJECT).join(F.broadcast(typical), "phase").select(
        *PROJECT, "phase", hours.alias("hours"), F.try_divide(F.col("seconds") * F.lit(100.0), F.col("whole")).alias("pct_of_project"),
        (F.col("median") / 3600).alias("typical_hours"), F.try_divide(F.col("seconds").cast("double"), F.col("median")).alias("ratio"))


def phase_hours_against_norm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase hours of all stored projects against the norm."""
    return phase_hours_against_norm(load_entries(spark, tables_dir))


# Phase hours against the median over all projects (DuckDB).
PHASE_HOURS_AGAINST_NORM_SQL = with_entries(
    f"p AS (SELECT *, {phase_sql()} AS phase FROM entries WHERE start_date IS NOT NULL AND client IS NOT NULL "
    "AND project IS NOT NULL AND duration_s IS NOT NULL), "
    "g AS (SELECT client, project, phase, sum(duration_s) / 3600.0 AS hours FROM p WHERE phase IS NOT NULL GROUP BY ALL), "
    "m AS (SELECT phase, median(hours) AS typical_hours FROM g GROUP BY phase) "
    "SELECT g.*, 100 * hours / nullif(sum(hours) OVER (PARTITION BY client, project), 0) AS pct_of_project, typical_hours, "
    "hours / nullif(typical_hours, 0) AS ratio FROM g JOIN m USING (phase)")
