"""Parsing whole uploaded CSV texts into typed entries.

Each uploaded file is one text.  Inside a task, Python's ``csv`` module only
splits a text into records and cells (quoted commas, doubled quotes and
newlines inside quotes, LF or CRLF line ends).  Everything after that is
Spark: cells are matched to the canonical columns by exact header name,
never by position, typed exactly like stored export records, and any other
header's cell is kept in an ``extra`` map.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from hourglass.sources.csv_files import BOM, LONE_RETURN, RECORDS_PER_OUTPUT_BATCH, split_files
from hourglass.sources.exports import ENTRY_FIELDS, RAW_CELLS, type_entries
from hourglass.sources.tables import EXPORT_TEXTS, read_table

# Header names of a time-tracker CSV export and the raw cell column each fills.
HEADER_COLUMNS = {
    "User": "member",
    "Email": "email",
    "Client": "client",
    "Project": "project",
    "Task": "task",
    "Description": "description",
    "Billable": "billable",
    "Start date": "start_date",
    "Start time": "start_time",
    "End date": "end_date",
    "End time": "end_time",
    "Duration": "duration",
    "Tags": "tags",
}


def split_csv_text(content: str) -> tuple[list[str], list[list[str | None]]]:
    """Header names and records of one CSV text.

    A leading byte-order mark is dropped; blank lines at the very end are no
    records; short records are padded with nulls.  A header name that repeats
    keeps its first column only.  Cells may have any length, and a carriage
    return without a line feed is part of its cell.
    """
    if content.startswith(BOM):
        content = content[1:]
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    # The csv module would end a record at a lone carriage return, so a character that the text lacks stands in for it.
    stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in content) if LONE_RETURN.search(content) else None
    if stand_in:
        content = LONE_RETURN.sub(stand_in, content)
    rows = list(csv.reader(io.StringIO(content, newline="")))
    if stand_in:
        rows = [[cell.replace(stand_in, "\r") for cell in row] for row in rows]
    if not rows:
        return [], []
    header, records = rows[0], rows[1:]
    while records and records[-1] == []:
        records.pop()
    keep = [i for i, name in enumerate(header) if name not in header[:i]]
    names = [header[i] for i in keep]
    out = []
    for rec in records:
        out.append([rec[i] if i < len(rec) else None for i in keep])
    return names, out


def _record_schema(id_field: StructField) -> StructType:
    return StructType([
        id_field,
        StructField("record_no", LongType(), False),
        StructField("names", ArrayType(StringType()), False),
        StructField("cells", ArrayType(StringType()), False),
    ])


def split_records(texts: DataFrame, id_col: str, content_col: str = "content") -> DataFrame:
    """One row per data record of every text: id, ``record_no`` from 1, names and cells."""
    schema = _record_schema(texts.schema[id_col])
    # Ship this module's tokenizer with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: dict[str, list] = {id_col: [], "record_no": [], "names": [], "cells": []}
        for batch in batches:
            for key, content in zip(batch[id_col], batch[content_col]):
                names, records = split_csv_text(content or "")
                for no, cells in enumerate(records, start=1):
                    out[id_col].append(key)
                    out["record_no"].append(no)
                    out["names"].append(names)
                    out["cells"].append(cells)
                    if len(out["record_no"]) >= RECORDS_PER_OUTPUT_BATCH:
                        yield pd.DataFrame(out)
                        out = {k: [] for k in out}
        if out["record_no"]:
            yield pd.DataFrame(out)

    return texts.select(id_col, content_col).mapInPandas(split, schema)


def cells_by_column(records: DataFrame, id_col: str) -> DataFrame:
    """Untyped cells of split records in their columns, matched by header name; other cells are in the map ``extra``."""
    cells = F.map_from_arrays("names", "cells")
    return records.select(
        id_col, "record_no",
        *[cells.getItem(h).alias(c) for h, c in HEADER_COLUMNS.items()],
        F.map_filter(cells, lambda k, v: ~k.isin(*HEADER_COLUMNS)).alias("extra"),
    )


def records_to_entries(records: DataFrame, id_col: str) -> DataFrame:
    """Type split records into entries."""
    raw = cells_by_column(records, id_col)
    typed = type_entries(raw.select(id_col, "record_no", "extra", *RAW_CELLS), (id_col, "record_no", "extra"))
    return typed.select(id_col, "record_no", *ENTRY_FIELDS, "extra")


def ingest_texts(texts: DataFrame, id_col: str = "text_id", content_col: str = "content") -> DataFrame:
    """Typed entries of every record of every CSV text; header-only texts give no rows."""
    return records_to_entries(split_records(texts, id_col, content_col), id_col)


def read_export_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read exported CSV files (one or many, any header layout and size) as typed entries.

    Several files whose columns come in different orders are matched by name,
    never by position.  ``file_path`` and ``record_no`` give file order.  One
    large file is read by many tasks.
    """
    return records_to_entries(split_files(spark, paths), "file_path")


def ingest_export_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored upload text parsed into typed entries."""
    return ingest_texts(read_table(spark, tables_dir, EXPORT_TEXTS))
