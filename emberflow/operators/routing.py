"""Branches and merges of reading streams (tables and streams alike)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_branch(routed: DataFrame, *names: str, label: str = "label") -> DataFrame:
    """Rows of the named branches of a labelled stream (see ``route_by_threshold``)."""
    return routed.where(F.col(label).isin(*names))


def union_all(*frames: DataFrame, source: str | None = None) -> DataFrame:
    """Bag union of same-typed inputs, duplicates kept.

    With ``source`` each row is tagged with its input's position, so a
    caller can renumber arrival order before an ordered operator.
    """
    if not frames:
        raise ValueError("union_all needs at least one input")
    if source:
        frames = tuple(f.withColumn(source, F.lit(i)) for i, f in enumerate(frames))
    return reduce(lambda a, b: a.unionByName(b), frames)
