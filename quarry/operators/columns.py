"""Tables with different columns brought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_common(frames: list[DataFrame]) -> DataFrame:
    """All rows of all frames, with the columns that every frame has, in the first one's order."""
    shared = [c for c in frames[0].columns if all(c in f.columns for f in frames)]
    return reduce(DataFrame.unionAll, [f.select(*shared) for f in frames])
