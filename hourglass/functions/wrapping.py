"""Minimum-raggedness line wrapping of bar labels.

Chart labels are wrapped with a dynamic program that minimises raggedness
instead of packing greedily: the cost of a line is the square of
the room left at its end, the last line is free, a line may exceed the width
only when it holds a single word, and among equal totals the earliest break
wins.  Words are separated by white space.

``wrap_min_raggedness`` is the per-label routine; ``wrap_min_raggedness_udf``
runs it as a vectorised pandas UDF, meant for the distinct names only.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

INF = float("inf")


def line_costs(lengths: list[int], width: int, exponent: float = 2.0) -> list[list[float]]:
    """cost[i][j]: cost of words i..j on one line (``inf`` when they do not fit)."""
    n = len(lengths)
    cost = [[INF] * n for _ in range(n)]
    for i in range(n):
        used = -1
        for j in range(i, n):
            used += lengths[j] + 1
            room = width - used
            if j == n - 1:
                cost[i][j] = 0.0 if (j == i or room >= 0) else INF
            elif j == i:
                cost[i][j] = 0.0 if room < 0 else float(room) ** exponent
            else:
                cost[i][j] = INF if room < 0 else float(room) ** exponent
            if room < 0 and j > i:
                break
    return cost


def wrap_words(words: list[str], width: int, exponent: float = 2.0) -> tuple[list[str], float]:
    """Optimal lines for ``words`` and their total cost."""
    n = len(words)
    if n == 0:
        return [], 0.0
    cost = line_costs([len(w) for w in words], width, exponent)
    best = [INF] * n
    cut = [-1] * n
    for j in range(n):
        if cost[0][j] < INF:
            best[j], cut[j] = cost[0][j], -1
            continue
        for i in range(j):
            c = best[i] + cost[i + 1][j]
            if c < best[j]:
                best[j], cut[j] = c, i
    lines, j = [], n - 1
    while j >= 0:
        i = cut[j]
        lines.append(" ".join(words[i + 1:j + 1]))
        j = i
    return lines[::-1], best[n - 1]


def wrap_min_raggedness(text: str | None, width: int) -> str | None:
    """``text`` wrapped at ``width`` with minimum raggedness; lines joined by newlines."""
    if text is None:
        return None
    lines, _ = wrap_words(text.split(), width)
    return "\n".join(lines)


def wrap_min_raggedness_udf(col: Column, width: int) -> Column:
    """Vectorised wrapping of a string column; apply it to distinct names, not to every row."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @pandas_udf("string")
    def wrap(names: pd.Series) -> pd.Series:
        return names.map(lambda t: wrap_min_raggedness(t, width), na_action="ignore")

    return wrap(col)
