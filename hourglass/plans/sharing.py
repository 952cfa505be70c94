"""A copy of the history that can be shown to others."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.sources.exports import load_entries, write_entry_table

#: Columns whose texts are replaced.
PRIVATE = ("member", "client", "project", "description")


def replacement(column: str, secret: str) -> Column:
    """A name for the column's text that only someone with the secret can link to it; null stays null.

    A keyed SHA-256 (HMAC) of the column's name and text, so equal texts have
    equal names and different columns unrelated ones.
    """
    # HMAC pads the key to the hash's block of 64 bytes and mixes it in twice.
    key = secret.encode().hex().ljust(128, "0")
    if len(key) > 128:
        raise ValueError("the secret may have at most 64 bytes")
    mixed = lambda pad: F.unhex(F.lit("".join(f"{b ^ pad:02x}" for b in bytes.fromhex(key))))
    inner = F.unhex(F.sha2(F.concat(mixed(0x36), F.encode(F.concat(F.lit(f"{column}:"), F.col(column)), "UTF-8")), 256))
    return F.concat(F.lit(f"{column} "), F.left(F.sha2(F.concat(mixed(0x5C), inner), 256), F.lit(32)))


def shareable_history(entries: DataFrame, secret: str) -> DataFrame:
    """Every entry with its names and task text replaced; hours, dates and tags stay."""
    return entries.select("export_id", "line_no", *[replacement(c, secret).alias(c) for c in PRIVATE], "tags", "start_date", "start_ts", "duration_s")


def shareable_history_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Shareable copy of the stored history; without a secret, under a new one that is forgotten afterwards."""
    return shareable_history(load_entries(spark, tables_dir), secret or secrets.token_hex(32))


def write_shareable_history(spark: SparkSession, tables_dir: str, path: str, secret: str) -> None:
    """Write the shareable copy to a new folder, partitioned by start month."""
    write_entry_table(shareable_history_job(spark, tables_dir, secret), path)
