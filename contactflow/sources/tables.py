"""Named tables of the application, read from a folder of Parquet files or JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class TableSet:
    """Lazily opens ``{folder}/{name}.parquet`` for each application table.

    Each table is opened once per TableSet, so a job that uses a table in
    several places plans a single scan of it (Spark can reuse the exchange).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def read_table(spark: SparkSession, source: str, columns: Sequence[str] | None = None,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Reads all or some columns of a table.

    ``fmt="parquet"`` reads a path; ``fmt="jdbc"`` reads ``source`` as the
    ``dbtable`` of the connection in ``options`` (url, user, password, ...).
    Selecting columns lets Catalyst prune the scan (ReadSchema / JDBC column list).
    """
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(**(options or {})).option("dbtable", source).load()
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(source)
    return df.select(*columns) if columns else df
