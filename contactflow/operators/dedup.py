"""Keeping one whole row per key, in a chosen order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 keep: str = "first") -> DataFrame:
    """One whole row per key: the first (or last) by ``order``.

    Implemented as a grouped ``min_by``/``max_by`` of the row packed in a
    struct, ordered by a struct of the order columns. That is a hash
    aggregate with a map-side partial step, so a key holding a third of all
    rows is reduced inside each task before the shuffle, unlike a window,
    which would sort all of that key's rows in a single task.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    pick = F.min_by if keep == "first" else F.max_by
    if not payload:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(c) for c in payload])
    ordering = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    best = df.groupBy(*keys).agg(pick(row, ordering).alias("__row"))
    return best.select(*keys, *[F.col("__row")[c].alias(c) for c in payload]).select(*df.columns)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; null counts as one value."""
    return df.select(*cols).distinct()
