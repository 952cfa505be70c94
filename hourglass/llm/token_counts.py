"""Exact token counts at every prefix of a text.

Byte-pair encoding has a property that allows dynamic programming: the
encoding of a prefix ends with exactly one token, and that token is the one
that fits behind the encoding of the shorter prefix before it.  So the count
at each prefix follows from an earlier count.  With the counts stored, how
many tokens a cut text has, or how much of it fits a budget, needs no further
encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import ship_with_tasks
from hourglass.sources.tables import read_table

SPACE = "▁"
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


class PrefixCounter:
    """Token counts of text prefixes under a sentencepiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        if not any(map(self.model.is_byte, ids)):
            raise ValueError("the model needs byte fallback")
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in ids
                       if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))}
        self.scores = {piece: score for piece, score in self.scores.items() if self.merged(piece) == [piece]}
        # No token goes on from a word into the space behind it, so words can be counted one by one.
        spans_words = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores)
        self.units = re.compile(".+" if spans_words else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.known: dict[str, tuple[int, ...]] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.made_of: dict[str, tuple[str, str]] = {}

    def merged(self, text: str, keep: int = 1) -> list[str]:
        """Join the best-scored neighbours, the leftmost of equals, until none can be joined or ``keep`` parts are left."""
        parts = list(text)
        while True:
            joined = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not joined or len(parts) <= keep:
                return parts
            i = min(joined)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def halves(self, token: str) -> tuple[str, str]:
        """The two tokens whose join made ``token``."""
        if token not in self.made_of:
            self.made_of[token] = tuple(self.merged(token, keep=2))
        return self.made_of[token]

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` stays a token of its own behind the token ``before`` (empty: at the start).

        Takes the two tokens apart again, the later join first.  They stay
        apart unless what stood at their border would have joined sooner.
        """
        known = self.follows.get((before, token))
        if known is None:
            if len(self.follows) > 4 * REMEMBERED_WORDS:
                self.follows.clear()
            known = self.follows[before, token] = not before or self._stay_apart(before, token)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        scores, undone, undone_right = self.scores, float("-inf"), False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > undone or joined == undone and undone_right):
                return False
            if len(left) == 1 and len(right) == 1:
                return True
            undone_right = len(left) == 1 or len(right) > 1 and scores[right] <= scores[left]
            if undone_right:
                undone, right = scores[right], self.halves(right)[0]
            else:
                undone, left = scores[left], self.halves(left)[1]

    def unit_counts(self, unit: str) -> tuple[int, ...]:
        """Token counts of all prefixes of a word with the spaces before it."""
        scores, follows, counts, last = self.scores, self.follows, [0], [""]
        for end in range(1, len(unit) + 1):
            start = end - 1
            token = unit[start:end]
            while True:
                before = last[start]
                if token in scores or start == end - 1:
                    fits = follows.get((before, token))
                    if self.fits(before, token) if fits is None else fits:
                        break
                start -= 1
                token = unit[start:end]
                while token not in scores:
                    start -= 1
                    token = unit[start:end]
            counts.append(counts[start] + (1 if token in scores else len(token.encode("utf-8", "replace"))))
            last.append(token)
        return tuple(counts[1:])

    def by_unit(self, text: str) -> list[tuple[int, ...]]:
        """Prefix counts of each word of the text."""
        units = self.units.findall(self.model.normalize(text)) if text else []
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for unit in units:
            if unit not in known:
                known[unit] = self.unit_counts(unit)
        return [known[unit] for unit in units]

    def prefix_counts(self, text: str) -> np.ndarray:
        """The token count at every prefix of the text as the model normalises it, the last being the whole text's."""
        counts = self.by_unit(text)
        before = accumulate((c[-1] for c in counts), initial=0)
        return np.fromiter((b + n for c, b in zip(counts, before) for n in c), dtype=np.int32)

    def count_and_fit(self, text: str, limit: int) -> tuple[int, int]:
        """The token count, and the characters of the longest prefix that has at most ``limit`` tokens."""
        counts = self.by_unit(text)
        total = sum(c[-1] for c in counts)
        if total <= limit:
            return total, sum(map(len, counts))
        tokens = chars = 0
        for c in counts:
            if tokens + c[-1] > limit and tokens + c[-1] + 1 > limit:
                return total, chars + max((i for i, n in enumerate(c, 1) if tokens + n <= limit), default=0)
            tokens, chars = tokens + c[-1], chars + len(c)
        return total, chars


@cache
def counter(model_file: str) -> PrefixCounter:
    """One counter for each Python process."""
    return PrefixCounter(model_file)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, store_prefixes: bool = False) -> DataFrame:
    """Count the tokens of every text.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one
    row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit, and
    fits_chars, the length of the longest prefix of the normalised text that
    has at most ``limit`` tokens.  With ``store_prefixes``, prefix_counts holds
    the count at every prefix.  A null text counts as empty.  ``model_file``
    must be readable on every executor.
    """
    ship_with_tasks(__name__)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prefixes = counter(model_file)
        for batch in batches:
            texts = batch.pop("text")
            found = [prefixes.count_and_fit(text, limit) for text in texts]
            batch["n_tokens"], batch["fits_chars"] = [n for n, _ in found], [n for _, n in found]
            if store_prefixes:
                batch["prefix_counts"] = [prefixes.prefix_counts(text) for text in texts]
            yield batch

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInPandas(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, fits_chars long"
        + ", prefix_counts array<int>" * store_prefixes)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), *counted.columns[3:])


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the stored documents under the 32k-piece model in the folder TOKENIZER_DIR."""
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
