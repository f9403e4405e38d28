"""Orderings for "hottest reading" choices.

Spark orders doubles with NaN above every number, which is the order the
operators need.  A struct compares field by field, so one ``max`` over
``(temperature, tie-break, payload...)`` picks the whole hottest row without
a sort or a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hottest_key(temperature: str = "temperature", seq: str = "seq",
                ties: str = "first") -> list[Column]:
    """Leading struct fields: temperature, then the tie-break on ``seq``.

    ``ties="first"`` lets the smaller seq win a tie, ``"last"`` the larger.
    """
    if ties not in ("first", "last"):
        raise ValueError("ties must be 'first' or 'last'")
    tie = -F.col(seq) if ties == "first" else F.col(seq)
    return [F.col(temperature).alias("_t"), tie.alias("_tie")]


def hottest_struct(payload: list[str], temperature: str = "temperature",
                   seq: str = "seq", ties: str = "first") -> Column:
    """Struct whose maximum is the hottest row, carrying ``payload`` fields."""
    return F.struct(*hottest_key(temperature, seq, ties),
                    *[F.col(p).alias(p) for p in payload])
