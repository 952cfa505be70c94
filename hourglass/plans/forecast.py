"""Forecast of each client's hours for the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.filters import DateLike
from hourglass.operators.periods import month_start
from hourglass.plans.params import AUDIT_END
from hourglass.sources.exports import load_entries

#: After so many months a month's hours count half as much.
HALF_LIFE = 6
MONTHS_AHEAD = 3


def forecast_client_hours(entries: DataFrame, as_of: DateLike, months_ahead: int = MONTHS_AHEAD, half_life: float = HALF_LIFE) -> DataFrame:
    """Expected hours of every client in the month of ``as_of`` and those after it.

    Looks only at whole months before.  The forecast is the weighted mean of
    the client's monthly hours since its first month, recent months counting
    more and months without entries as 0.  Returns client, month_start, hours.
    """
    this_month = F.trunc(F.lit(as_of).cast("date"), "month")
    months = entries.where((F.col("start_date") < this_month) & F.col("client").isNotNull() & F.col("duration_s").isNotNull()) \
        .withColumn("month_start", month_start()).groupBy("client", "month_start").agg((F.sum("duration_s") / 3600.0).alias("hours"))

    age = F.months_between(this_month, F.col("month_start")) - 1
    fade = F.lit(0.5 ** (1 / half_life))
    # The weights of all months since the first add up to a geometric series.
    weights = (1 - F.pow(fade, F.max(age) + 1)) / (1 - fade)
    expected = months.groupBy("client").agg((F.sum(F.col("hours") * F.pow(fade, age)) / weights).alias("hours"))

    ahead = F.sequence(F.lit(0), F.lit(months_ahead - 1))
    return expected.select("client", F.explode(F.transform(ahead, lambda i: F.add_months(this_month, i))).alias("month_start"), "hours")


def forecast_client_hours_job(spark: SparkSession, tables_dir: str, as_of: DateLike = AUDIT_END) -> DataFrame:
    """The forecast from the stored records, as of the end of the audit range."""
    return forecast_client_hours(load_entries(spark, tables_dir), as_of)
