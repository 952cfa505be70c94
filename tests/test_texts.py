"""Whole-text CSV ingest: tokenizer cases, a round trip, header checks and uploads."""

from __future__ import annotations

import csv
import io
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from hourglass.sources import csv_text, exports, uploads
from hourglass.sources.csv_text import HEADER_COLUMNS, split_csv_text


def test_split_handles_quotes_newlines_bom_and_final_newline():
    # Made-up upload text for the test: BOM, CRLF, a quoted comma, a doubled quote and an embedded newline.
    text = '\ufeffClient,Tags,Duration\r\n"Acme, Inc","say ""hi""",01:00:00\r\nBirch,"two\nlines",\r\n'
    names, records = split_csv_text(text)
    assert names == ["Client", "Tags", "Duration"]
    assert records == [["Acme, Inc", 'say "hi"', "01:00:00"], ["Birch", "two\nlines", ""]]


def test_split_header_only_and_short_records():
    assert split_csv_text("Client,Project\n") == (["Client", "Project"], [])
    assert split_csv_text("Client,Project\nAcme") == (["Client", "Project"], [["Acme", None]])
    assert split_csv_text("") == ([], [])


def test_cells_of_any_length_and_lone_returns():
    long = "n" * 200_000
    assert split_csv_text(f"Client,Tags\r\nA\rB,\"{long}\rx\"\r\nC,d\n") == (["Client", "Tags"], [["A\rB", f"{long}\rx"], ["C", "d"]])


def _as_text(frame: pd.DataFrame, rng: random.Random) -> str:
    names = list(HEADER_COLUMNS)
    rng.shuffle(names)
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(names)
    for _, row in frame.iterrows():
        writer.writerow(["" if pd.isna(row[HEADER_COLUMNS[n]]) else row[HEADER_COLUMNS[n]] for n in names])
    text = buf.getvalue()
    if rng.random() < 0.3:
        text = text.rstrip("\r\n")
    return ("\ufeff" if rng.random() < 0.3 else "") + text


def test_round_trip_of_stored_records(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "export_lines.parquet"))
    pdf = lines.toPandas().sort_values(["export_id", "line_no"])
    rng = random.Random(7)
    texts, record_map = [], []
    for export_id, frame in pdf.groupby("export_id", sort=True):
        texts.append((int(export_id), _as_text(frame, rng)))
        for no, line_no in enumerate(frame["line_no"], start=1):
            record_map.append((int(export_id), no, int(line_no)))
    text_df = spark.createDataFrame(texts, "text_id long, content string")
    parsed = csv_text.ingest_texts(text_df)
    mapping = spark.createDataFrame(record_map, "text_id long, record_no long, line_no long")
    got = parsed.join(mapping, ["text_id", "record_no"]).drop("record_no", "extra").withColumnRenamed(
        "text_id", "export_id")
    want = exports.type_entries(lines)
    assert parsed.count() == lines.count()
    cols = want.columns
    assert got.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*cols)).count() == 0


def test_columns_matched_by_name_and_extra_kept(spark):
    # Made-up upload texts for the test: two files with the same columns in different orders.
    texts = spark.createDataFrame([
        (1, "Client,Duration,Start date,Amount ()\nAcme,01:00:00,2/1/2024,12\n"),
        (2, "Start date,Amount (),Client,Duration\n2/1/2024,7,Birch,02:00:00"),
        (3, "Client,Duration\n"),
    ], "text_id long, content string")
    rows = {r["text_id"]: r for r in csv_text.ingest_texts(texts).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["client"], rows[1]["duration_s"], rows[1]["extra"]) == ("Acme", 3600, {"Amount ()": "12"})
    assert (rows[2]["client"], rows[2]["duration_s"], rows[2]["extra"]) == ("Birch", 7200, {"Amount ()": "7"})
    assert rows[2]["start_date"].isoformat() == "2024-02-01" and rows[1]["project"] is None


def test_combine_uploads_keeps_every_record(spark, sf001):
    combined = uploads.combine_uploads_job(spark, sf001)
    n_lines = spark.read.parquet(os.path.join(sf001, "export_lines.parquet")).count()
    n_texts = csv_text.ingest_export_texts_job(spark, sf001).count()
    assert combined.count() == n_lines + n_texts
    assert combined.where(F.col("account_id").isNull()).count() == 0


def test_current_upload_keeps_only_latest_upload(spark, odd_dir):
    files = spark.read.parquet(os.path.join(odd_dir, "export_files.parquet"))
    lines = spark.read.parquet(os.path.join(odd_dir, "export_lines.parquet"))
    got = uploads.current_upload_entries(lines, files)
    latest = files.groupBy("account_id").agg(F.max("uploaded_at").alias("m"))
    keep = files.join(latest, "account_id").where(F.col("uploaded_at") == F.col("m")).select("export_id")
    assert got.count() == lines.join(keep, "export_id").count()
    assert got.join(keep, "export_id", "left_anti").count() == 0


def test_current_upload_matches_check_sql(spark, sf001):
    from tests.compare import assert_same_rows

    assert_same_rows(uploads.current_upload_entries_job(spark, sf001), sf001, uploads.CURRENT_UPLOAD_ENTRIES_SQL)
