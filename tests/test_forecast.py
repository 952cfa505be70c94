"""The forecast against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hourglass.plans.forecast import forecast_client_hours


def test_recent_months_count_more(spark):
    d = dt.date
    rows = [("a", d(2025, 2, 3), 3600), ("a", d(2025, 2, 9), 3600), ("a", d(2025, 4, 1), 4 * 3600),
            ("b", d(2025, 4, 30), 3600), ("b", d(2025, 5, 2), 99 * 3600), ("c", None, 3600), (None, d(2025, 4, 1), 3600), ("d", d(2025, 4, 1), None)]
    entries = spark.createDataFrame(rows, "client string, start_date date, duration_s long")
    found = {(r.client, r.month_start.month): r for r in forecast_client_hours(entries, "2025-05-07", months_ahead=2, half_life=1).collect()}
    assert len(found) == 4
    # Client a: 4 hours last month, none before that, and 2 hours three months ago.
    assert found["a", 5].hours == pytest.approx((4 + 2 / 4) / (1 + 1 / 2 + 1 / 4))
    assert found["b", 5].hours == found["b", 6].hours == pytest.approx(1)


def test_no_history(spark):
    entries = spark.createDataFrame([], "client string, start_date date, duration_s long")
    assert forecast_client_hours(entries, "2025-05-07").count() == 0
