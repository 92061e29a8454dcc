"""Table mutations as pure functions from the old table to its new state.

Parquet has no UPDATE or MERGE, so each mutation returns a DataFrame that a
sink writes to a new location; the old state stays readable until then.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.operators.ids import number_rows


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New state of ``target``: keys of ``source`` replace their rows wholly
    (nulls and blanks included), other rows stay, unseen keys are inserted.

    ``source`` must already hold one row per key. One full outer join on the
    keys does the work, so the source plan runs once and both sides shuffle
    once by key.
    """
    values = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"__t_{c}") for c in values])
    s = source.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in values], F.lit(True).alias("__hit"))
    j = t.join(s, list(keys), "full_outer")
    return j.select(*keys, *[F.when(F.col("__hit"), F.col(f"__s_{c}")).otherwise(F.col(f"__t_{c}")).alias(c)
                             for c in values]).select(*target.columns)


def insert_with_keys(target: DataFrame, rows: DataFrame, id_col: str,
                     order: Sequence[str]) -> DataFrame:
    """The rows to append, each with a new id ``max(target.id) + position``.

    Positions follow ``order``; an empty target starts at 1. No conflict
    handling: every row is a new row.
    """
    top = target.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return number_rows(rows, order, id_col, start=top + F.lit(1))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """New state of ``target`` with the unseen rows of ``rows`` added; idempotent."""
    keys = list(keys or target.columns)
    new = rows.select(*target.columns).dropDuplicates(keys)
    new = new.join(target.select(*keys), [new[k].eqNullSafe(target[k]) for k in keys], "left_anti")
    return target.unionByName(new)


def update_by_key(target: DataFrame, changes: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Overwrites ``cols`` of matching rows; never inserts.

    ``changes`` holds at most one row per key. A match marker decides, so a
    change may also set a column to null.
    """
    ch = changes.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__new_{c}") for c in cols],
                        F.lit(True).alias("__hit"))
    j = target.join(ch, target[key] == ch["__k"], "left")
    out = [F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
           if c in cols else F.col(c) for c in target.columns]
    return j.select(*out)


def update_all(target: DataFrame, assignments: Mapping[str, object]) -> DataFrame:
    """Sets columns on every row, whatever their old value; there is no filter."""
    typed = {c: F.lit(v).cast(target.schema[c].dataType) for c, v in assignments.items()}
    return target.withColumns(typed)


def split_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]],
                  reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Splits rows into (accepted, rejected); the first rule a row meets names its reason."""
    reason = None
    for name, cond in reversed(list(rules)):
        reason = F.when(cond, F.lit(name)).otherwise(reason if reason is not None else F.lit(None))
    tagged = df.withColumn(reason_col, reason if reason is not None else F.lit(None).cast("string"))
    return (tagged.filter(F.col(reason_col).isNull()).drop(reason_col),
            tagged.filter(F.col(reason_col).isNotNull()))
