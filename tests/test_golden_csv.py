"""The eleven reports on a small hand-checked CSV export.

The rows are made up for the test.  They hit a tie, a share of exactly 3 %,
a month share of exactly 10 %, half-to-even rounding, same-day entries whose
file order decides the runs, a null client, an ISO date and an entry outside
the range.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hourglass.plans import bars, effort, leaders, monthly
from hourglass.sources.csv_text import read_export_csv

GOLDEN_CSV = """Client,Project,Description,Start date,Start time,End date,End time,Duration,Tags
Acme,Atlas,Scoping,2/1/2024,08:00:00,2/1/2024,18:00:00,10:00:00,Protocol development
Acme,Atlas,Scoping,02/02/2024,08:00:00,02/02/2024,13:00:00,05:00:00,Grant preparation
Acme,Atlas,Modelling,02/05/2024,14:00:00,02/05/2024,22:00:00,08:00:00,Analysis
Acme,Atlas,Drafting,02/05/2024,08:00:00,02/05/2024,10:00:00,02:00:00,Manuscript preparation
Acme,Atlas,Modelling,02/06/2024,08:00:00,02/06/2024,16:00:00,08:00:00,Analysis
Acme,Atlas,Poster,02/07/2024,08:00:00,02/07/2024,10:30:00,02:30:00,Abstract
Acme,Atlas,Modelling,02/09/2024,08:00:00,02/09/2024,12:30:00,04:30:00,Analysis
Birch,Beacon,,02/12/2024,08:00:00,02/12/2024,13:00:00,05:00:00,Analysis
Cedar,Comet,Seminar,02/13/2024,08:00:00,02/13/2024,11:00:00,03:00:00,"Departmental seminars, service"
Dune,Atlas,Review,02/14/2024,08:00:00,02/14/2024,10:00:00,02:00:00,Revisions
Birch,Beacon,Drafting,10/01/2024,08:00:00,10/02/2024,09:30:00,25:30:00,Manuscript preparation
Birch,Beacon,Modelling,10/31/2024,20:00:00,11/01/2024,05:30:00,09:30:00,Re-analysis
Elm,Echo,Review,10/10/2024,08:00:00,10/10/2024,14:30:00,06:30:00,"Analysis, Revisions"
Elm,,Admin,10/11/2024,08:00:00,10/11/2024,11:30:00,03:30:00,
Fir,Fjord,Admin,10/14/2024,08:00:00,10/14/2024,11:15:00,03:15:00,Publication
Elm,Echo,Review,10/15/2024,08:00:00,10/15/2024,09:45:00,01:45:00,Revisions
NA,Beacon,Admin,10/16/2024,08:00:00,10/16/2024,18:00:00,10:00:00,Analysis
Acme,Atlas,Modelling,11/01/2024,08:00:00,11/01/2024,17:00:00,09:00:00,Analysis
Acme,Atlas,Modelling,2024-02-20,08:00:00,2024-02-20,09:00:00,01:00:00,Analysis
"""
START, END = "2024-02-01", "2024-10-31"


@pytest.fixture(scope="module")
def entries(spark):
    folder = tempfile.mkdtemp(prefix="hourglass-golden-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", newline="") as fh:
        fh.write(GOLDEN_CSV)
    df = read_export_csv(spark, path)
    return df.withColumnRenamed("file_path", "export_id").withColumnRenamed("record_no", "line_no").cache()


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_leaders(entries):
    assert _rows(leaders.top_client(entries, START, END), "client", "hours") == [("Acme", 40.0), ("Birch", 40.0)]
    assert _rows(leaders.top_project(entries, START, END), "project", "hours") == [("Beacon", 50.0)]
    assert _rows(leaders.top_task(entries, START, END), "description", "hours") == [("Modelling", 30.0)]


def test_effort_shares(entries):
    def shares(df):
        return {r["label"]: (r["hours"], r["hours_rounded"]) for r in df.collect()}

    assert shares(effort.effort_by_client(entries, START, END)) == {
        "Acme": (40, 40), "Birch": (40, 40), "Elm": (11.75, 12), "Fir": (3.25, 3), "Other": (5, 5)}
    assert shares(effort.effort_by_project(entries, START, END)) == {
        "Atlas": (42, 42), "Beacon": (50, 50), "Echo": (8.25, 8), "Fjord": (3.25, 3), "Other": (3, 3)}
    assert shares(effort.effort_share_keep_lone(entries, START, END)) == {
        "Atlas": (42, 42), "Beacon": (50, 50), "Echo": (8.25, 8), "Fjord": (3.25, 3), "Comet": (3, 3)}
    assert shares(effort.effort_by_phase(entries, START, END)) == {
        "Analysis": (35.5, 36), "Analysis, Revisions": (6.5, 6), "Grant preparation": (5, 5),
        "Manuscript preparation": (27.5, 28), "Protocol development": (10, 10), "Publication": (3.25, 3),
        "Re-analysis": (9.5, 10), "Revisions": (3.75, 4), "Other": (5.5, 6)}
    assert shares(effort.effort_by_task(entries, START, END)) == {
        "Admin": (16.75, 17), "Drafting": (27.5, 28), "Modelling": (30, 30), "Review": (10.25, 10),
        "Scoping": (15, 15), "Other": (5.5, 6)}


def test_monthly_effort_keeps_exactly_ten_percent(entries):
    got = [(r["year_month"], r["project"], r["client"], round(r["pct"], 4))
           for r in monthly.monthly_effort(entries, START, END).orderBy("month_start", "project").collect()]
    assert got == [
        ("2024-2", "Atlas", "Acme", 80.0), ("2024-2", "Beacon", "Birch", 10.0), ("2024-2", "Other", "Other", 10.0),
        ("2024-10", "Beacon", "Birch", 75.2688), ("2024-10", "Echo", "Elm", 17.7419),
        ("2024-10", "Other", "Other", 6.9892)]


def test_bars(entries):
    assert _rows(bars.hours_by_client(entries, START, END), "client", "hours", "label", "label_rank") == [
        ("Acme", 40.0, "Acme", 3), ("Birch", 40.0, "Birch", 4), ("Cedar", 3.0, "Other", 1),
        ("Dune", 2.0, "Other", 1), ("Elm", 11.75, "Elm", 2), ("Fir", 3.25, "Other", 1)]
    assert _rows(bars.hours_by_project(entries, START, END), "client", "project", "hours", "label", "label_rank") == [
        ("Acme", "Atlas", 40.0, "Atlas", 3), ("Birch", "Beacon", 40.0, "Beacon", 4),
        ("Cedar", "Comet", 3.0, "Other", 1), ("Dune", "Atlas", 2.0, "Atlas", 3),
        ("Elm", "Echo", 8.25, "Echo", 2), ("Fir", "Fjord", 3.25, "Other", 1)]


def test_null_duration_voids_leaders(spark, entries):
    # A made-up extra entry without a duration.
    extra = entries.limit(1).selectExpr(
        "export_id", "999 AS line_no", *[c for c in entries.columns if c not in ("export_id", "line_no")])
    extra = extra.selectExpr(*[("CAST(NULL AS BIGINT) AS duration_s" if c == "duration_s" else c)
                               for c in entries.columns])
    voided = entries.unionByName(extra)
    assert leaders.top_client(voided, START, END).count() == 0
    # Acme and Birch tie on 40 hours, so the client dimension has two rows.
    assert leaders.top_leaders_skip_nulls(voided, START, END).count() == 4
