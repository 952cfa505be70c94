"""The month-partitioned entry table round-trips and prunes months outside a range."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hourglass.sources.exports import load_entries, read_entry_table, write_entry_table


def test_round_trip_and_month_pruning(spark, sf0001):
    entries = load_entries(spark, sf0001)
    path = os.path.join(tempfile.mkdtemp(prefix="hourglass-entries-"), "entries")
    write_entry_table(entries, path)
    back = read_entry_table(spark, path).select(*entries.columns)
    assert back.count() == entries.count()
    assert back.exceptAll(entries).count() == 0

    ranged = read_entry_table(spark, path, "2024-07-01", "2025-07-01").where(
        F.col("start_date").between("2024-07-01", "2025-07-01"))
    want = entries.where(F.col("start_date").between("2024-07-01", "2025-07-01"))
    assert ranged.exceptAll(want).count() == 0 and want.exceptAll(ranged).count() == 0
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "start_month" in partition_filters
