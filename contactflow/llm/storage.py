"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contactflow.session import new_work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh place in the shared folder and read back.

    Later steps read only the columns they need, and a lost executor costs a
    new read of the files instead of a new run of everything before them.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
