"""Shared pieces of the corpus operators: materialised intermediates and native text expressions."""

from __future__ import annotations

import math
import string
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.session import shared_folder

#: Short rows, such as pairs of ids, that one task takes with ease.
ROWS_PER_TASK = 100_000


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def packed(short_rows: DataFrame, most_rows: int) -> DataFrame:
    """``short_rows``, which has at most ``most_rows`` rows, in no more partitions than they fill.

    Every step over a small table otherwise leaves files for each of the
    session's shuffle partitions, most of them empty.
    """
    return short_rows.coalesce(max(1, math.ceil(most_rows / ROWS_PER_TASK)))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case.

    ``lower`` is several times faster than ``translate`` and does the same to
    a text without other letters than A-Z.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def hash_fraction(*columns: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def to_every_task(small: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``small`` as a broadcast side if it has at most ``most_rows`` short rows; beyond that Spark shuffles both sides."""
    return F.broadcast(small) if small.count() <= most_rows else small


def ship_with_tasks(module_name: str) -> None:
    """Send the module's functions along with the tasks that call them, so that executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
