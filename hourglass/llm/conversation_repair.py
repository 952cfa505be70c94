"""Cheapest repair of conversations whose turns don't follow the role grammar.

    conversation = [ [system] exchange { exchange } ]        exchange = user assistant

Repair is generalised LR parsing over a graph-structured stack: for every turn
all stacks try to keep it, give it another role, delete it or insert a turn
before it.  A finished exchange is reduced at once, so a stack is fully told by
its top, and stacks with equal tops merge into the one with the least (cost,
edits).  Which top follows from which, and at what cost, can be worked out for
any stretch of turns without knowing what came before; long conversations are
parsed in such stretches, which are then joined in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import materialized, ship_with_tasks
from hourglass.operators.joins import join_null_safe
from hourglass.operators.scans import PLACE, in_order

#: Stack tops: nothing yet, a system turn, an open exchange, a finished exchange.
TOPS = ("", "s", "u", "a")
COMPLETE = ("", "a")
#: Initials of the roles that may follow each top, and the one role that a changed or inserted turn gets there.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NEW_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}
REROLE_COST = INSERT_COST = 2
DELETE_COST, TRUNCATED_COST = 3, 1

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Turns in one stretch, and stretches whose parses a task remembers.
STRETCH_BITS, REMEMBERED = 10, 50_000

Way = tuple[str, str, int, str]  # top before, top after, cost, edits


def ways_past(turn: str) -> list[Way]:
    """All edits of one turn, given as its role's initial and ``d`` (to delete), ``t`` (truncated) or ``-``.

    Two inserted turns in a row would be a whole exchange, which never pays.
    """
    initial, fault = turn
    ways = [(top, top, DELETE_COST, "D") for top in TOPS]
    if fault == "d":
        return ways
    late = TRUNCATED_COST * (fault == "t")
    for top in TOPS:
        for before, inserted in ((top, ""), (NEW_ROLE[top], "I")):
            cost = late + INSERT_COST * len(inserted)
            if initial in FOLLOWS[before]:
                ways.append((top, initial, cost, inserted + "K"))
            ways.append((top, NEW_ROLE[before], cost + REROLE_COST, inserted + "R"))
    return ways


def advance(stacks: dict[str, tuple[int, int]], ways: Iterable[Way]) -> tuple[dict[str, tuple[int, int]], dict[str, tuple[str, str]]]:
    """Take all stacks one step further and merge those with equal tops.

    ``stacks`` has the cost of each top and the rank of its edits so far in
    ASCII order, which is enough to compare longer ones.  Also returns the top
    and the edits from which each new top came.
    """
    best: dict[str, tuple[int, int, str, str]] = {}
    for top, after, cost, edits in ways:
        if top in stacks:
            so_far, rank = stacks[top]
            found = (so_far + cost, rank, edits, top)
            if after not in best or found < best[after]:
                best[after] = found
    ranks = {path: i for i, path in enumerate(sorted({found[1:3] for found in best.values()}))}
    return ({after: (cost, ranks[rank, edits]) for after, (cost, rank, edits, _) in best.items()},
            {after: (top, edits) for after, (_, _, edits, top) in best.items()})


def trace(steps: list[dict[str, tuple[str, str]]], top: str) -> list[tuple[str, str]]:
    """The top before each step and the step's edits, on the way that ends in ``top``."""
    path = []
    for step in reversed(steps):
        top, edits = step[top]
        path.append((top, edits))
    return path[::-1]


def ways_through(turns: str, known: dict[str, list[Way]]) -> list[Way]:
    """The best way through a stretch of turns from each top to each other; two characters stand for a turn."""
    if turns not in known:
        if len(known) > REMEMBERED:
            known.clear()
        ways = []
        for start in TOPS:
            stacks, steps = {start: (0, 0)}, []
            for i in range(0, len(turns), 2):
                stacks, step = advance(stacks, ways_past(turns[i:i + 2]))
                steps.append(step)
            ways += [(start, top, cost, " ".join(edits for _, edits in trace(steps, top))) for top, (cost, _) in stacks.items()]
        known[turns] = ways
    return known[turns]


def illegal_pairs(turns: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    initials = turns[::2]
    return sum(after == "s" or after not in FOLLOWS.get(before, "") for before, after in zip(initials, initials[1:]))


def finish(stretches: list[list[Way]]) -> tuple[int, list[tuple[str, str]], str | None]:
    """Join a conversation's stretches: its cost, the top before and the edits of each, and the role inserted at the end."""
    stacks, steps = {"": (0, 0)}, []
    for ways in stretches:
        stacks, step = advance(stacks, ways)
        steps.append(step)
    ends = [(cost, rank, "", top) for top, (cost, rank) in stacks.items() if top in COMPLETE]
    ends += [(cost + INSERT_COST, rank, "I", top) for top, (cost, rank) in stacks.items() if NEW_ROLE[top] in COMPLETE]
    cost, _, inserted, top = min(ends)
    return cost, trace(steps, top), ROLE_NAMES[NEW_ROLE[top]] if inserted else None


def new_roles(top: str, edits: list[str], turns: str) -> tuple[list[str | None], list[str | None]]:
    """For each turn of a stretch, the role inserted before it and its own new role."""
    inserted, changed = [], []
    for edit, initial in zip(edits, turns[::2]):
        if edit[0] == "I":
            top = NEW_ROLE[top]
        inserted.append(ROLE_NAMES[top] if edit[0] == "I" else None)
        if edit[-1] != "D":
            top = initial if edit[-1] == "K" else NEW_ROLE[top]
        changed.append(ROLE_NAMES[top] if edit[-1] == "R" else None)
    return inserted, changed


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault: ``blank`` (no text), ``duplicate`` (role and text seen earlier), ``truncated`` (ends without ``.``, ``!`` or ``?``) or null.

    ``turns`` comes from ``in_order``.  The texts are left out.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    said = F.sha2(F.concat_ws("\0", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256)
    short = turns.select("conv_id", "turn", "role", PLACE, said.alias("said"), (text == "").alias("blank"),
                         F.right(text, F.lit(1)).isin(*".!?").alias("ended"))
    # A turn's place is its own key, so that a text repeated very often doesn't meet in one task.
    first = short.groupBy("conv_id", "said").agg(F.min(PLACE).alias(PLACE)).select(PLACE, F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    return short.join(first, PLACE, "left").select("conv_id", "turn", "role", PLACE, fault.alias("fault"))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored.  Turns are taken by turn, nulls first, then by role and text.
    Keeping a turn costs 0, a new role or an inserted turn without text 2, a
    deletion 3 (blank and duplicate turns must go), and 1 more for each
    truncated turn that stays.  Null roles and texts count as empty; rows with
    a null conv_id are one conversation.

    Returns two tables.  Report, one row per conversation: conv_id, gaps
    (missing turn numbers), blank, duplicate, truncated, illegal (neighbours
    whose roles may not follow each other), cost and audit (the edits' initials
    in order; the first in ASCII order of equally cheap ones).  Repaired turns:
    conv_id, position, role, text.
    """
    ship_with_tasks(__name__)
    ordered = in_order(conversations.select("conv_id", "turn", "role", "text"), ["conv_id"], ["turn", "role", "text"])
    faults = materialized(with_faults(ordered))

    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    code = F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "d").otherwise("-")
    coded = F.array_sort(F.collect_list(F.struct(F.col(PLACE).alias("place"), F.concat(initial, code).alias("code"))))
    stretches = faults.groupBy("conv_id", F.shiftright(PLACE, STRETCH_BITS).alias("stretch")).agg(coded.alias("coded")).select(
        "conv_id", F.col("coded")[0]["place"].alias("start"), F.array_join("coded.code", "").alias("turns"))

    @F.pandas_udf("tops array<string>, afters array<string>, costs array<int>, edits array<string>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[Way]] = {}
        for batch in batches:
            yield pd.DataFrame([[list(c) for c in zip(*ways_through(turns, known))] for turns in batch],
                               columns=["tops", "afters", "costs", "edits"])

    def join_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "start", "illegal", "cost", "audit", "edits", "inserted", "changed", "appended"]
        current, rows = None, []

        def repaired() -> list[list]:
            cost, path, last = finish([list(zip(r.tops, r.afters, r.costs, r.edits)) for r in rows])
            found = []
            for row, (top, edits) in zip(rows, path):
                split = edits.split()
                found.append([row.key, row.start, None, None, None, split, *new_roles(top, split, row.turns), None])
            found[-1][-1] = last
            audit = "".join(edits for _, edits in path).replace(" ", "") + "I" * (last is not None)
            found[0][2:5] = illegal_pairs("".join(r.turns for r in rows)), cost, audit
            return found

        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if rows and row.key != current:
                    out += repaired()
                    rows = []
                current = row.key
                rows.append(row)
            yield pd.DataFrame(out, columns=columns)
        if rows:
            yield pd.DataFrame(repaired(), columns=columns)

    # Keys travel as text, since pandas would round large numbers beside a null.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("null"))
    parsed = stretches.select(key.alias("key"), "start", "turns", parse("turns").alias("ways")).select("key", "start", "turns", "ways.*")
    edits = materialized(parsed.repartition("key").sortWithinPartitions("key", "start").mapInPandas(
        join_stretches, "key string, start long, illegal long, cost long, audit string, edits array<string>, "
                        "inserted array<string>, changed array<string>, appended string"))

    count = lambda fault: F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counted = faults.groupBy("conv_id").agg(gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    conv_id = F.when(F.col("key") != "null", F.substring("key", 2, 1 << 30)).cast(conversations.schema["conv_id"].dataType)
    costs = edits.where("cost is not null").select(conv_id.alias("conv_id"), "illegal", "cost", "audit")
    return join_null_safe(counted, costs, ["conv_id"]), repaired_turns(ordered, edits)


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits: conv_id, position, role and text of every turn after the repair."""
    each = edits.select("start", "appended", F.size("edits").alias("n"), F.posexplode(F.arrays_zip("edits", "inserted", "changed")).alias("nth", "edit"))
    each = each.select((F.col("start") + F.col("nth")).alias(PLACE), "edit.*", F.when(F.col("nth") == F.col("n") - 1, F.col("appended")).alias("appended"))
    turn = lambda step, there, role, text: F.when(there, F.struct(F.lit(step).alias("step"), role.alias("role"), text.alias("text")))
    role, text, none = F.coalesce("changed", "role", F.lit("")), F.coalesce("text", F.lit("")), F.lit("")
    made = F.array_compact(F.array(
        turn(0, F.col("inserted").isNotNull(), F.col("inserted"), none),
        turn(1, ~F.col("edits").endswith("D"), role, text),
        turn(2, F.col("appended").isNotNull(), F.col("appended"), none)))
    return ordered.join(each, PLACE).select("conv_id", PLACE, F.explode(made).alias("made")) \
        .select("conv_id", (F.col(PLACE) * 3 + F.col("made.step")).alias("position"), "made.role", "made.text")
