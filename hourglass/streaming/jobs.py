"""Streaming jobs over arriving export files.

All three jobs are restartable: progress lives in the query's checkpoint
folder, and every write is either Spark's exactly-once file sink or a
micro-batch write keyed by its batch id that a replay overwrites.  No job
sets a watermark, so records with old start dates are never dropped.

* ``start_entry_ingest`` appends typed entries to a Parquet table.
* ``start_monthly_hours`` keeps a stateful (month, client) aggregate and
  writes each micro-batch's changed rows; ``read_monthly_hours`` takes the
  latest row per key.
* ``start_timeline`` keeps the phase runs of every project month by month.  A
  batch recomputes only the months of the projects that it has records of, so
  a late record can split or join runs without a look at the rest of the
  history; ``read_timeline`` joins the runs that go on from month to month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourglass.operators.filters import DateLike, filter_date_range
from hourglass.operators.joins import join_null_safe
from hourglass.operators.periods import month_start
from hourglass.operators.runs import number_runs, run_segments
from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.plans.timeline import GROUP, finish_timeline
from hourglass.functions.phases import phase_of
from hourglass.streaming.sources import typed_export_stream

BATCH = "batch_id"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def start_entry_ingest(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Append typed entries of arriving files to the Parquet table at ``table_dir``."""
    typed = typed_export_stream(spark, source_dir)
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def read_entry_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The entries committed so far by ``start_entry_ingest``."""
    return spark.read.parquet(table_dir)


def start_monthly_hours(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Keep entries and seconds per (month, client) current as files arrive."""
    typed = typed_export_stream(spark, source_dir).where(F.col("start_date").isNotNull())
    agg = typed.groupBy(month_start().alias("month_start"), "client").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("duration_s").alias("seconds"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, result_dir, batch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def read_monthly_hours(spark: SparkSession, result_dir: str) -> DataFrame:
    """Monthly hours per client: the latest written row of every (month, client)."""
    changes = spark.read.parquet(result_dir)
    latest = changes.groupBy("month_start", "client").agg(
        F.max_by(F.struct("entries", "seconds"), BATCH).alias("_v"))
    return latest.select(
        "month_start", "client", F.col("_v.entries").alias("entries"),
        (F.coalesce(F.col("_v.seconds"), F.lit(0)) / F.lit(3600.0)).alias("hours"))


def start_timeline(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    start: DateLike = AUDIT_START,
    end: DateLike = AUDIT_END,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the phase runs of [start, end] as files arrive.

    ``state_dir`` holds two tables: ``entries`` (the phased entries by batch and
    month) and ``runs`` (the runs of every project's month that a batch
    touched).
    """
    entries_dir = f"{state_dir}/entries"
    typed = filter_date_range(typed_export_stream(spark, source_dir), start, end)
    phased = typed.withColumn("phase", phase_of("tags")).where(F.col("phase").isNotNull()).select(
        "export_id", "line_no", *GROUP, "start_date", "phase", month_start().alias("month"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Rows of a month are brought together, so that not every task writes a file for every month.
        batch.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{entries_dir}/{BATCH}={batch_id}")
        stored = batch.sparkSession.read.schema(f"{_ddl(batch)}, {BATCH} long").parquet(entries_dir)
        touched = stored.where(F.col(BATCH) == batch_id).select(*GROUP, "month").distinct()
        # At most one value per calendar month; as plain values they keep the other months' files closed.
        months = [r.month for r in touched.select("month").distinct().collect()]
        history = stored.where((F.col(BATCH) <= batch_id) & F.col("month").isin(months)).drop(BATCH)
        project_month = [*GROUP, "month"]
        runs = run_segments(number_runs(join_null_safe(history, touched, project_month, "left_semi"), project_month), project_month)
        _write_batch(runs.select(*project_month, "run_no", "phase", "start_dt", "last_dt"), f"{state_dir}/runs", batch_id)

    writer = (phased.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def join_monthly_runs(runs: DataFrame) -> DataFrame:
    """Timeline segments from each month's runs: a run goes on if the project's next month with entries begins in its phase."""
    numbered = number_runs(runs.withColumn("file", F.lit(0)).withColumnRenamed("run_no", "part"), GROUP, day="month", file="file", line="part")
    segments = numbered.groupBy(*GROUP, "run_no").agg(
        F.min("phase").alias("phase"), F.min("start_dt").alias("start_dt"), F.max("last_dt").alias("last_dt"))
    return join_null_safe(segments, runs.groupBy(*GROUP).agg(F.min("start_dt").alias("overall_start")), GROUP)


def read_timeline(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current phase timeline, from the latest runs of every project's month."""
    runs = spark.read.parquet(f"{state_dir}/runs")
    month = [*GROUP, "month"]
    latest = join_null_safe(runs, runs.groupBy(*month).agg(F.max(BATCH).alias("latest")), month)
    return finish_timeline(join_monthly_runs(latest.where(F.col(BATCH) == F.col("latest")).drop(BATCH, "latest")))
