"""Conversations as token sequences for training, assembled from separately encoded pieces.

A turn is laid out as

    [SYSTEM_PROMPT] text [/SYSTEM_PROMPT]     of the system
    [INST] text [/INST]                       of the user
    text </s>                                 of the assistant
    [ROLE] name [/ROLE] text </s>             of anyone else

where each control string is one reserved id behind the vocabulary.  Texts are
encoded on their own, so no text can turn into a reserved id.  As the layout
may also be written out as plain text, a control string inside a text gets a
backslash behind its first character, which reading takes away again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import ship_with_tasks

CONTROL = ("</s>", "[INST]", "[/INST]", "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]", "[ROLE]", "[/ROLE]")
END, USER, END_USER, SYSTEM, END_SYSTEM, ROLE, END_ROLE = range(len(CONTROL))
#: Marks before and after the text, for the roles that have their own.
MARKS = {"system": ([SYSTEM], [END_SYSTEM]), "user": ([USER], [END_USER]), "assistant": ([], [END])}
LEARNED_ROLE = "assistant"

REST = "|".join(re.escape(c[1:]) for c in CONTROL)
TO_ESCAPE = re.compile(rf"([<\[])(\\*)(?={REST})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={REST})")

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The tokenizer's pattern fails on far longer runs of white space, so these are encoded in pieces.
LONG_SPACE = re.compile(r"\s{10000}")


def escaped(text: str) -> str:
    """``text`` without any control string."""
    return TO_ESCAPE.sub(r"\1\2\\", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return ESCAPED.sub(r"\1\2", text)


class ChatCodec:
    """Turns to token ids and back, under a byte-level vocabulary given as a file of ranks."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.reserved = max(ranks.values()) + 1

    def encode(self, text: str) -> list[int]:
        text, start, ids = escaped(text), 0, []
        for run in LONG_SPACE.finditer(text):
            ids += self.encoding.encode_ordinary(text[start:run.end()])
            start = run.end()
        return ids + self.encoding.encode_ordinary(text[start:])

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids[ids < self.reserved].tolist())

    def assemble(self, roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        """Token ids of every turn, and which of them a model learns from: the assistant's text and its end."""
        ids, ends, learned = [], [], []
        for role, text in zip(roles, texts):
            if role in MARKS:
                before, after = MARKS[role]
                ids += [self.reserved + m for m in before]
            else:
                after = [END]
                ids += [self.reserved + ROLE, *self.encode(role), self.reserved + END_ROLE]
            start = len(ids)
            ids += self.encode(text)
            ids += [self.reserved + m for m in after]
            ends.append(len(ids))
            if role == LEARNED_ROLE:
                learned.append((start, len(ids)))
        # +1 where a learned span starts and -1 behind its end: the running sum is the mask.
        steps = np.zeros(len(ids) + 1, dtype=np.int8)
        for start, end in learned:
            steps[start] += 1
            steps[end] -= 1
        mask = np.cumsum(steps[:-1], dtype=np.int8) > 0
        cuts = ends[:-1]
        return pd.DataFrame({"token_ids": np.split(np.array(ids, dtype=np.int32), cuts) if ends else [],
                             "loss_mask": np.split(mask, cuts) if ends else []})

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """Role, text, learned text and length as plain text of one turn."""
        marks = ids[ids >= self.reserved] - self.reserved
        role = {USER: "user", SYSTEM: "system"}.get(marks[0], LEARNED_ROLE)
        start = 0
        if marks[0] == ROLE:
            start = int(np.argmax(ids == self.reserved + END_ROLE))
            role = unescaped(self.decode(ids[:start]))
        n_chars = len(self.decode(ids[:start])) + len(text := self.decode(ids[start:])) + sum(len(CONTROL[m]) for m in marks)
        return role, unescaped(text), unescaped(self.decode(ids[mask])), n_chars


def format_conversations(conversations: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids and loss mask of every turn.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored.  Returns one row per row: conv_id, turn, token_ids, loss_mask.  A
    conversation's sequence is that of its turns in order, so a long one is
    never put together in one task.  A null role or text counts as empty, and
    ids and turns may be null or repeated.  ``ranks_file`` must be readable on
    every executor.
    """
    ship_with_tasks(__name__)

    @F.pandas_udf("token_ids array<int>, loss_mask array<boolean>")
    def assemble(turns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        codec = ChatCodec(ranks_file)
        for roles, texts in turns:
            yield codec.assemble(roles, texts)

    made = assemble(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return conversations.select("conv_id", "turn", made.alias("made")).select("conv_id", "turn", "made.*")


def read_turns(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """What formatted turns say: conv_id, turn, role, text, learned (the text under the loss mask) and n_chars (length as plain text, control strings included)."""
    ship_with_tasks(__name__)

    @F.pandas_udf("role string, text string, learned string, n_chars long")
    def read(turns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        codec = ChatCodec(ranks_file)
        for ids, masks in turns:
            yield pd.DataFrame([codec.read(i, m) for i, m in zip(ids, masks)], columns=["role", "text", "learned", "n_chars"])

    said = read("token_ids", "loss_mask")
    return formatted.select("conv_id", "turn", said.alias("said")).select("conv_id", "turn", "said.*")


def default_ranks_file() -> str:
    """The 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
