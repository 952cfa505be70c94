"""Label expressions: white-space squeezing, greedy wrapping, name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_space(c: Column | str) -> Column:
    """White-space runs made one space, then trimmed."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def wrap_greedy(c: Column | str, width: int) -> Column:
    """Pack words greedily into lines of at most ``width`` characters.

    White space is squeezed first; a word longer than ``width`` stands alone on
    its line; lines are joined by a newline.  Names that differ only in white
    space get the same wrapped label and so pool into one bar.
    """
    line = rf"(.{{1,{width}}}|\S+)(?: |$)"
    wrapped = F.regexp_replace(squeeze_space(c), line, "$1\n")
    return F.regexp_replace(wrapped, r"\n\z", "")


def name_key(c: Column | str) -> Column:
    """Case- and spacing-insensitive key of a name: squeezed white space, lower case."""
    return F.lower(F.regexp_replace(_col(c), r"\s+", " "))
