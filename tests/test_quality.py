"""Data-quality jobs return the same rows as their check SQL."""

from __future__ import annotations

import pytest

from hourglass.plans import quality
from tests.compare import assert_same_rows

CASES = {
    "duplicate_records": (quality.duplicate_records_job, quality.DUPLICATE_RECORDS_SQL),
    "entries_past_midnight": (quality.entries_past_midnight_job, quality.ENTRIES_PAST_MIDNIGHT_SQL),
    "duration_mismatch": (quality.duration_mismatch_job, quality.DURATION_MISMATCH_SQL),
    "late_entries": (quality.late_entries_job, quality.LATE_ENTRIES_SQL),
    "client_name_variants": (quality.client_name_variants_job, quality.CLIENT_NAME_VARIANTS_SQL),
    "export_profile": (quality.export_profile_job, quality.EXPORT_PROFILE_SQL),
    "quarantine_bad_cells": (quality.quarantine_bad_cells_job, quality.QUARANTINE_BAD_CELLS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_matches_check_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_matches_check_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_quarantine_keeps_typing_and_raw_text(spark):
    # Made-up cells for the test: a padded valid date, an ISO date, a bad clock and a bad duration.
    rows = [(1, 1, " 2/1/2024 ", "2024-02-01", "25:00:00", "07:05:09", "1:30")]
    lines = spark.createDataFrame(
        rows, "export_id long, line_no long, start_date string, end_date string, "
              "start_time string, end_time string, duration string")
    got = {(r["column"], r["raw"]) for r in quality.quarantine_bad_cells(lines).collect()}
    assert got == {("end_date", "2024-02-01"), ("start_time", "25:00:00"), ("duration", "1:30")}


def test_duplicate_records_tell_null_from_empty_and_count_files(spark):
    # Made-up records for the test: (export_id, line_no, client, description).
    rows = [(2, 1, "A", None), (1, 7, "A", None), (1, 5, "A", None), (1, 6, "A", ""), (1, 8, None, "A"),
            (3, 1, "A\",\"description\":\"B", None), (3, 2, "A", "B"), (3, 3, "x", "y"), (3, 4, "x", "y")]
    lines = spark.createDataFrame(rows, "export_id long, line_no long, client string, description string")
    got = {tuple(r) for r in quality.duplicate_records(lines).collect()}
    assert got == {(1, 5, 3, 2), (3, 3, 2, 1)}
