"""Workload reports on a few rows, made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.plans import workload
from hourglass.sources import merging
from hourglass.sources.exports import RAW_CELLS, type_entries

RANGE = ("2024-07-01", "2025-07-01")
CELLS = ["export_id", "line_no", "member", "client", "project", "billable", "start_date", "start_time", "end_date", "end_time", "duration"]
DAY = dt.date


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (1, 1, "ann", "A", "p", "Yes", "7/1/2024", "23:30:00", None, None, "01:00:00"),  # Monday, past midnight
        (1, 2, "ann", "A", "p", "No", "7/1/2024", "09:00:00", None, None, "03:00:00"),
        (1, 3, "ann", "A", None, "yes", "7/1/2024", "10:00:00", None, None, "01:00:00"),
        (1, 4, None, "A", "p", "Yes", "7/11/2024", None, None, None, None),
        (1, 5, "bob", "B", "q", None, "7/1/2023", "08:00:00", None, None, "02:00:00"),
        (1, 6, "bob", "A", "p", "Yes", "7/5/2024", "09:00:00", None, None, "169:00:00"),  # Friday, a week and an hour
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if i < 2 else 'string'}" for i, c in enumerate(CELLS)))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_billable_effort(lines):
    assert rows(workload.billable_effort_by_client(type_entries(lines), *RANGE)) == {("A", 170.0, 3.0, 1.0, 17000 / 173, 300 / 173)}


def test_hours_by_member_and_month(lines):
    july = DAY(2024, 7, 1)
    assert rows(workload.hours_by_member_and_month(type_entries(lines))) == {
        (july, "ann", 3, 5.0), (july, None, 1, 0.0), (july, "bob", 1, 169.0), (DAY(2023, 7, 1), "bob", 1, 2.0)}


def test_effort_shift(lines):
    found = workload.effort_shift_by_project(type_entries(lines), RANGE, ("2023-07-01", "2024-06-30"))
    assert rows(found) == {("A", "p", 173.0, 0.0, 100.0, 0.0, 100.0), ("B", "q", 0.0, 2.0, 0.0, 100.0, -100.0)}


def test_project_pauses(lines):
    assert rows(workload.project_pauses(type_entries(lines))) == {
        ("A", "p", DAY(2024, 7, 1), DAY(2024, 7, 11), 3, 173.0, 5, DAY(2024, 7, 5)),
        ("B", "q", DAY(2023, 7, 1), DAY(2023, 7, 1), 1, 2.0, None, None)}


def test_project_switches(lines):
    assert rows(workload.project_switches_by_day(type_entries(lines), *RANGE)) == {
        ("ann", DAY(2024, 7, 1), 3, 2, 2, 5.0), ("bob", DAY(2024, 7, 5), 1, 1, 0, 169.0)}


def test_working_hours(lines):
    found = {(r.weekday, r.hour): r.hours for r in workload.working_hours_pattern(type_entries(lines), *RANGE).collect()}
    extra = {(1, 9): 1, (1, 10): 2, (1, 11): 1, (1, 23): 0.5, (2, 0): 0.5, (5, 9): 1}
    assert found == {(d, h): 1 + extra.get((d, h), 0) for d in range(1, 8) for h in range(24)}


def test_double_booked(lines):
    assert {(r.line_no, r.overlap_s) for r in workload.double_booked_entries(type_entries(lines)).collect()} == {(3, 3600)}


def test_dates_follow_the_file(spark):
    cells = [(1, 1, "13/1/2024", "2/1/2024"), (1, 2, "31/2/2024", None), (2, 1, "2024-03-07", "3/7/2024"), (2, 2, "2024-03-08", "x"), (3, 1, "NA", None)]
    lines = spark.createDataFrame([(*c, "08:00:00", "25:00:00") for c in cells],
                                  "export_id long, line_no long, start_date string, end_date string, start_time string, end_time string")
    eight = lambda d: dt.datetime(d.year, d.month, d.day, 8)
    assert rows(merging.type_dates_by_file_format(lines)) == {
        (1, 1, "day/month/year", DAY(2024, 1, 13), eight(DAY(2024, 1, 13)), DAY(2024, 1, 2), None),
        (1, 2, "day/month/year", None, None, None, None),
        (2, 1, "year-month-day", DAY(2024, 3, 7), eight(DAY(2024, 3, 7)), None, None),
        (2, 2, "year-month-day", DAY(2024, 3, 8), eight(DAY(2024, 3, 8)), None, None),
        (3, 1, "month/day/year", None, None, None, None)}


def test_overlapping_exports_count_once(spark):
    schema = ", ".join(f"{c} {'long' if i < 2 else 'string'}" for i, c in enumerate(CELLS + ["email", "task", "description", "tags"]))
    cell = lambda file, no, client: (file, no, "ann", client, *[None] * 11)
    lines = spark.createDataFrame([cell(1, 1, "A"), cell(2, 1, "A"), cell(2, 2, "A"), cell(1, 2, "B"), cell(2, 3, "B"), cell(3, 1, "A"), cell(9, 1, "A")], schema)
    files = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "export_id long, account_id long")
    found = merging.merge_overlapping_exports(lines, files)
    assert {(r.export_id, r.line_no) for r in found.collect()} == {(2, 1), (2, 2), (1, 2), (3, 1)}


def test_merging_moves_records_once(spark):
    lines = spark.createDataFrame([(1, 1, "Ann")], "export_id long, line_no long, member string")
    lines = lines.select("*", *[F.lit(None).cast("string").alias(c) for c in RAW_CELLS if c != "member"])
    files = spark.createDataFrame([(1, 7)], "export_id long, account_id long")
    plan = merging.merge_overlapping_exports(lines, files)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(account_id") == 1
