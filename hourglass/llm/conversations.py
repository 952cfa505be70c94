"""What the conversation operators share: digests of ordered texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import ship_with_tasks


def digests_in_order(rows: DataFrame, key: str, order: Sequence[str], texts: Sequence[str], separator: str = "") -> DataFrame:
    """SHA-256 of the texts of each key, joined in the given order.

    Returns one row per key with a lowercase hex column ``<text>_sha256`` for
    each of ``texts``.  Nulls count as empty; a null key is a key of its own.
    A digest has to see its texts one after the other, so a key's rows pass
    through one task, but only the digests stay in its memory.
    """
    ship_with_tasks(__name__)
    names, between = [f"{t}_sha256" for t in texts], separator.encode()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, hashes = None, []
        for batch in batches:
            done = []
            for name, *parts in zip(batch["_key"], *[batch[f"_text{i}"] for i in range(len(texts))]):
                if name == current:
                    for h in hashes:
                        h.update(between)
                else:
                    if current is not None:
                        done.append([current, *[h.hexdigest() for h in hashes]])
                    current, hashes = name, [hashlib.sha256() for _ in texts]
                for h, part in zip(hashes, parts):
                    h.update(part.encode())
            yield pd.DataFrame(done, columns=["_key", *names])
        if current is not None:
            yield pd.DataFrame([[current, *[h.hexdigest() for h in hashes]]], columns=["_key", *names])

    # Keys travel as text, since pandas would round large numbers beside a null.
    named = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("null"))
    keyed = rows.select(named.alias("_key"), *order, *[F.coalesce(t, F.lit("")).alias(f"_text{i}") for i, t in enumerate(texts)])
    found = keyed.repartition("_key").sortWithinPartitions("_key", *order).drop(*order) \
        .mapInPandas(digest, ", ".join(f"{c} string" for c in ["_key", *names]))
    value = F.when(F.col("_key") != "null", F.substring("_key", 2, 1 << 30)).cast(rows.schema[key].dataType)
    return found.select(value.alias(key), *names)
