"""Repaired entries and the shareable copy, on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest

from hourglass.plans.sharing import shareable_history
from hourglass.sources.exports import type_entries
from hourglass.sources.repairs import repair_entries

AT = dt.datetime


def test_missing_values_follow_from_the_other_cells(spark):
    rows = [
        (1, "7/1/2024", "09:00:00", "7/1/2024", "10:30:00", "01:30:00"),  # complete
        (2, "7/1/2024", "09:00:00", "7/2/2024", "00:30:00", None),
        (3, "7/1/2024", "09:00:00", "7/1/2024", "08:00:00", None),  # ends before it starts
        (4, None, None, "7/2/2024", "00:30:00", "01:00:00"),
        (5, "7/1/2024", "25:00:00", "7/2/2024", "00:30:00", "01:00:00"),
        (6, "7/2/2024", None, "7/2/2024", "00:30:00", "01:00:00"),  # would start the day before
        (7, None, "09:00:00", None, None, None),
    ]
    cells = "line_no long, start_date string, start_time string, end_date string, end_time string, duration string"
    lines = spark.createDataFrame(rows, cells).selectExpr("1L as export_id", "*")
    found = {r.line_no: (r.start_date, r.start_ts, r.duration_s, r.repaired) for r in repair_entries(lines).collect()}
    first = dt.date(2024, 7, 1)
    assert found == {
        1: (first, AT(2024, 7, 1, 9), 5400, []),
        2: (first, AT(2024, 7, 1, 9), 55800, ["duration_s"]),
        3: (first, AT(2024, 7, 1, 9), None, []),
        4: (first, AT(2024, 7, 1, 23, 30), 3600, ["start_date", "start_ts"]),
        5: (first, AT(2024, 7, 1, 23, 30), 3600, ["start_ts"]),
        6: (dt.date(2024, 7, 2), None, 3600, []),
        7: (None, None, None, []),
    }


def test_replacements_hide_names_and_keep_groups(spark):
    cells = "export_id long, line_no long, member string, client string, project string, description string"
    lines = spark.createDataFrame([(1, 1, "Ann", "Ann", "P", None), (1, 2, "Ann", "ann", "P", "x"), (1, 3, None, "Ann", "Q", "x")], cells)
    shared = shareable_history(type_entries(lines), "made-up secret")
    rows = {r.line_no: r for r in shared.collect()}
    digest = hmac.new(b"made-up secret", b"member:Ann", hashlib.sha256).hexdigest()
    assert rows[1].member == rows[2].member == f"member {digest[:32]}"
    assert rows[1].client == rows[3].client != rows[2].client and rows[1].client.split()[1] != rows[1].member.split()[1]
    assert rows[3].member is None and rows[1].description is None
    other = {r.line_no: r for r in shareable_history(type_entries(lines), "another").collect()}
    assert other[1].member != rows[1].member
    with pytest.raises(ValueError):
        shareable_history(type_entries(lines), "x" * 65)
