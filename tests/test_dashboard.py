"""The whole audit produces the same eleven reports as the individual jobs."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from hourglass.plans import dashboard


def test_audit_outputs_equal_reports_over_all_uploads(spark, sf001):
    out_dir = tempfile.mkdtemp(prefix="hourglass-audit-")
    paths = dashboard.write_time_audit(spark, sf001, out_dir)
    assert sorted(paths) == sorted(dashboard.REPORTS)
    long = dashboard.time_audit_dashboard_job(spark, sf001)
    counts = {r["report"]: r["count"] for r in long.groupBy("report").count().collect()}
    entries = dashboard.audit_entries(spark, sf001)
    for name, path in paths.items():
        written = spark.read.parquet(path)
        direct = dashboard.REPORTS[name](entries, "2024-07-01", "2025-07-01")
        assert written.count() == direct.count() == counts.get(name, 0)
        assert written.exceptAll(direct.select(*written.columns)).count() == 0


def test_audit_rows_are_json_of_report_columns(spark, sf0001):
    row = dashboard.time_audit_dashboard_job(spark, sf0001).where(F.col("report") == "effort_by_client").first()
    assert set(json.loads(row["row"])) >= {"label", "hours", "hours_rounded", "pct"}
