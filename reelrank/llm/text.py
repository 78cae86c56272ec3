"""Column expressions shared by the native text operators.

White space is the six ASCII characters ``SPACE``; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def without_space(text: Column) -> Column:
    """The text with every white-space character deleted; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", "")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
