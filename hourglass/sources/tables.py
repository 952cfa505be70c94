"""Access to the stored export tables.

Tables are Parquet folders or files named after the table inside one
directory.  Reading through this module keeps column pruning and filter
pushdown intact: callers select only what they use and Catalyst narrows the
scan to those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EXPORT_LINES = "export_lines"
EXPORT_FILES = "export_files"
EXPORT_TEXTS = "export_texts"
ACCOUNTS = "accounts"
AUDIT_REQUESTS = "audit_requests"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir`` (``name.parquet`` or ``name``)."""
    with_ext = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(with_ext):
        return with_ext
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
