"""Connected components of a table of links."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import materialized, packed, ship_with_tasks

#: Links, which are two numbers each, that one task joins at once.
LINKS_PER_TASK = 500_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id of the links between ``a`` and ``b``, and the smallest id that it reaches through them."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    lowest = np.arange(len(ids))
    while (lowest[left] != lowest[right]).any():
        x, y = lowest[left], lowest[right]
        np.minimum.at(lowest, np.maximum(x, y), np.minimum(x, y))
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
    return ids, ids[lowest]


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ids of one task's links, LINKS_PER_TASK at a time, each with the smallest id that it reaches there."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= LINKS_PER_TASK:
            yield _components(held)
            held, rows = [], 0
    if held:
        yield _components(held)


def _components(held: list[pd.DataFrame]) -> pd.DataFrame:
    links = pd.concat(held)
    return pd.DataFrame(dict(zip(("id", "component"), smallest_reachable(links["a"].to_numpy(), links["b"].to_numpy()))))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: one row (id, component) per id in ``links`` (a, b).

    ``links`` should be stored, since it is read more than once.  Tasks first
    join the links that they hold, which settles links that one task takes
    with ease.  Otherwise each step maps every id to the smallest id next to
    it and then merges the links between mapped ids, so the links shrink until
    none is left.  Links and labels stay in Spark; only a count comes to the
    driver.
    """
    ship_with_tasks(__name__)
    links = links.select("a", "b").where("a <> b")
    rows = links.count()
    joined = materialized(links.coalesce(max(1, math.ceil(rows / LINKS_PER_TASK))).mapInPandas(_joined, "id long, component long"))
    if rows < LINKS_PER_TASK:
        return joined
    found = joined.where("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    edges = materialized(found.union(found.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    rows = most = edges.count()
    labels = packed(edges, most).select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    while rows:
        edges = packed(edges, rows)
        nearest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to"))
        onward = nearest.select(F.col("a").alias("to"), F.col("to").alias("further"))
        mapped = materialized(packed(nearest.join(onward, "to").select("a", F.col("further").alias("to")), rows))
        labels = materialized(packed(labels.join(mapped.withColumnRenamed("a", "component"), "component", "left")
                                     .select("id", F.coalesce("to", "component").alias("component")), most))
        far = mapped.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = materialized(packed(edges.join(mapped, "a").join(far, "b").where("to <> to_b")
                                    .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), rows))
        rows = edges.count()
    return labels
