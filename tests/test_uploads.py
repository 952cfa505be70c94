"""Changes between two uploads of an account; the records are made up for the test."""

from __future__ import annotations

import datetime as dt

from hourglass.sources.uploads import upload_changes


def test_added_removed_and_edited_records(spark):
    july = (dt.date(2024, 7, 1), dt.date(2024, 7, 31))
    files = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 8, 1), *july), (2, 7, dt.datetime(2024, 9, 1), july[0], dt.date(2024, 8, 31)), (3, 8, dt.datetime(2024, 9, 1), *july),
         (4, 7, dt.datetime(2024, 7, 1), *july)],
        "export_id long, account_id long, uploaded_at timestamp, period_start date, period_end date")
    lines = spark.createDataFrame(
        [(1, 1, "same", "7/1/2024"), (1, 2, "old name", "7/2/2024"), (1, 3, "twice", "7/3/2024"), (1, 4, "late", "8/5/2024"), (4, 1, "older upload", "7/1/2024"),
         (2, 1, " same ", "07/01/2024"), (2, 2, "new name", "7/2/2024"), (2, 3, "twice", "7/3/2024"), (2, 4, "twice", "7/3/2024"), (2, 5, "august", "8/2/2024"),
         (3, 1, "only upload", "7/1/2024")],
        "export_id long, line_no long, client string, start_date string")
    found = {(r.account_id, r.client, r.copies_before, r.copies_now) for r in upload_changes(lines, files).collect()}
    assert found == {(7, "old name", 1, 0), (7, "new name", 0, 1), (7, "twice", 1, 2)}
