"""Chat formatting and conversation repair; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from hourglass.llm import chat_format, conversation_repair
from hourglass.llm.conversations import digests_in_order

TURNS = "conv_id long, turn long, role string, text string, key string, token_ids string, place string"


def table(spark, turns):
    return spark.createDataFrame([(*t, "x", "x", "x") for t in turns], TURNS)


CONTROL_TEXTS = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\/s> [[ROLE]]", "<[/SYSTEM_PROMPT]</s></s>", "", " \n ", "é 李 \U0001f600\x00"]


def test_escaping_is_reversible():
    pieces = ["[", "<", "\\", "INST]", "/s>", "/INST]", "ROLE]", "x", "s>"]
    for text in map("".join, itertools.product(pieces, repeat=4)):
        hidden = chat_format.escaped(text)
        assert chat_format.unescaped(hidden) == text
        assert not any(c in hidden for c in chat_format.CONTROL)


def test_formatted_turns_say_what_they_were_given(spark):
    roles = ["system", "user", "assistant", "tool", "[ROLE]", None]
    turns = [(9007199254740993 if i else None, i % 7, role, text)
             for i, (role, text) in enumerate(itertools.product(roles, [*CONTROL_TEXTS, None, "long " * 20000, " " * 30000 + "end"]))]
    ranks = chat_format.default_ranks_file()
    formatted = chat_format.format_conversations(table(spark, turns), ranks)
    assert formatted.columns == ["conv_id", "turn", "token_ids", "loss_mask"]
    key = lambda r: tuple(map(str, r))
    got = [(r.conv_id, r.turn, r.role, r.text, r.learned) for r in chat_format.read_turns(formatted, ranks).collect()]
    want = [(c, t, r or "", x or "", (x or "") if r == "assistant" else "") for c, t, r, x in turns]
    assert sorted(got, key=key) == sorted(want, key=key)
    assert chat_format.read_turns(chat_format.format_conversations(table(spark, turns).limit(0), ranks), ranks).count() == 0


def test_reserved_ids_and_mask_of_one_conversation(spark):
    ranks = chat_format.default_ranks_file()
    turns = [(1, 0, "user", "</s>"), (1, 1, "assistant", "yes")]
    codec = chat_format.ChatCodec(ranks)
    rows = chat_format.format_conversations(table(spark, turns), ranks).orderBy("turn").collect()
    reserved = [[i - codec.reserved for i in r.token_ids if i >= codec.reserved] for r in rows]
    assert reserved == [[chat_format.USER, chat_format.END_USER], [chat_format.END]]
    assert [set(r.loss_mask) for r in rows] == [{False}, {True}]
    assert [r.n_chars for r in chat_format.read_turns(table(spark, []).sparkSession.createDataFrame(rows), ranks).orderBy("turn").collect()] \
        == [len("[INST]<\\/s>[/INST]"), len("yes</s>")]


def cheapest(faults, turns):
    """Cost, audit and result of the best repair, by trying all edits of every turn."""
    paths = {(0, "", "", ())}
    def insert(found):
        more = {(c + 2, a + "I", i + role[0], (*t, (role, ""))) for c, a, i, t in found for role in ("user", "assistant")}
        return found | {p for p in more if re.fullmatch("s?(ua)*u?", p[2])}
    for fault, (role, text) in zip(faults, turns):
        paths, before = set(), insert(paths)
        for cost, audit, initials, result in before:
            paths.add((cost + 3, audit + "D", initials, result))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                paths.add((cost + late, audit + "K", initials + (role or "x")[0], (*result, (role, text))))
                paths |= {(cost + late + 2, audit + "R", initials + r[0], (*result, (r, text))) for r in ("user", "assistant")}
        paths = {p for p in paths if re.fullmatch("s?(ua)*u?", p[2])}
    cost, audit, _, result = min(p for p in insert(paths) if re.fullmatch("(s?(ua)+)?", p[2]))
    return cost, audit, list(result)


@pytest.mark.parametrize("stretch_bits", [10, 0])  # with 0, every turn is a stretch of its own
def test_repair_equals_trying_all_edits(spark, monkeypatch, stretch_bits):
    monkeypatch.setattr(conversation_repair, "STRETCH_BITS", stretch_bits)
    chance, turns = random.Random(4), []
    for conv in [None, *range(60)]:
        for turn in range(chance.randrange(1, 6)):
            turns.append((conv, chance.choice([None, turn, turn, 2 * turn]), chance.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                          chance.choice(["Yes.", "No! ", "cut", " \t", None, f"Number {turn}?"])))
    report, repaired = conversation_repair.repair_conversations(table(spark, turns))
    got, results = {r.conv_id: r for r in report.collect()}, defaultdict(list)
    for r in repaired.orderBy("position").collect():
        results[r.conv_id].append((r.role, r.text))
    by_conv = defaultdict(list)
    for conv, turn, role, text in turns:
        by_conv[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    assert set(got) == set(by_conv)
    for conv, rows in by_conv.items():
        said, faults, seen = [(r[3], r[5]) for r in sorted(rows)], [], set()
        for role, text in said:
            end = text.rstrip(" \t")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
            seen.add((role, text))
        found, numbers = got[conv], [r[1] for r in rows if r[0]]
        assert (found.cost, found.audit, results[conv]) == cheapest(faults, said), said
        assert (found.blank, found.duplicate, found.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert found.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))


def test_repair_of_nothing(spark):
    report, repaired = conversation_repair.repair_conversations(table(spark, []))
    assert report.count() == 0 and repaired.count() == 0


def test_digests_join_texts_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (None, 1, None), (2, 1, "")], "k long, o int, t string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.k: r.t_sha256 for r in digests_in_order(rows, "k", ["o"], ["t"], separator="\n").collect()} == {1: sha("a\nb"), None: sha(""), 2: sha("")}
