"""Headed UTF-8 CSV files: reading with file order kept, and writing.

``read_csv`` reads every cell as text in one distributed pass:

* the header is read as an ordinary line, so every file's header is checked
  against the expected names, and repeated names fail the read early;
* lines with more fields than the header, empty ones included, are rejected
  instead of being cut silently;
* cells that are missing-value tokens become null; all other text, spaces
  and leading zeros are kept;
* each line gets its 1-based position in its file (``fila``): the rows of
  every file split are numbered locally and the splits of a file are
  stitched together with a small table of per-split counts.

A UTF-8 byte-order mark before the header is ignored. Quoted fields with
line breaks need ``multi_line=True``, which reads each file in one task.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions.cleaning import MISSING_TOKENS, null_if_in

_RAW = "__raw"
BOM = "\ufeff"


@dataclass
class CsvRead:
    """Lines read from CSV files: the accepted ones and those rejected with a reason."""

    lines: DataFrame
    rejects: DataFrame


def header_names(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """The header of the first file (its first line), parsed as CSV. Only that one
    line is read; ``read_csv`` then checks every other file against it."""
    first = spark.read.text(paths if isinstance(paths, str) else list(paths)).limit(1).collect()
    if not first:
        raise ValueError(f"{paths}: no lines, no header")
    return next(csv.reader(io.StringIO(first[0].value.lstrip(BOM))))


def check_header(names: Sequence[str], required: Sequence[str] = ()) -> None:
    """Fails on repeated names (Spark would rename them) and on missing required ones."""
    folded = [n.lower() for n in names]
    repeated = sorted({n for n in names if folded.count(n.lower()) > 1})
    if repeated:
        raise ValueError(f"repeated header names: {repeated}")
    missing = [r for r in required if r not in names]
    if missing:
        raise ValueError(f"header lacks required columns: {missing}")


def _fields(raw: Column) -> Column:
    """Number of fields of a line that Spark found to have too many or too few (else null)."""
    unquoted = F.regexp_replace(raw, r'"[^"]*+"', "")
    return F.length(F.regexp_replace(unquoted, "[^,]", "")) + 1


def read_csv(spark: SparkSession, paths: str | Sequence[str], header: Sequence[str] | None = None,
             null_tokens: Sequence[str] = MISSING_TOKENS, multi_line: bool = False,
             keep: Sequence[str] | None = None, required: Sequence[str] = ()) -> CsvRead:
    """Reads headed CSV files that all share one header.

    ``header`` is the expected header; by default it is taken from the first
    file. It must not repeat a name and must hold every name in ``required``.
    Returns the data lines as ``source_file``, ``fila`` (1-based line after the
    header), any partition columns of the folder layout, and the columns in
    ``keep`` (default: the whole header) as strings; other columns are
    ignored. Lines with more fields than the header go to ``rejects`` with
    reason ``too_many_fields``.
    """
    header = list(header) if header is not None else header_names(spark, paths)
    check_header(header, list(required) + list(keep or ()))
    cols = [f"c{i}" for i in range(len(header))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols + [_RAW]])
    reader = (spark.read.schema(schema).option("header", False).option("escape", '"')
              .option("mode", "PERMISSIVE").option("multiLine", multi_line)
              .option("columnNameOfCorruptRecord", _RAW).option("columnPruning", False))
    raw = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    part_cols = [c for c in raw.columns if c not in cols and c != _RAW]
    tagged = raw.select(
        *part_cols, *cols, F.when(F.col(_RAW).isNotNull() | F.col(cols[0]).isNotNull(), _fields(F.col(_RAW))).alias("__fields"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"))
    splits = tagged.groupBy("source_file", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.partitionBy("source_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "__block", "__first",
                            F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), ["source_file", "__block"]).withColumn(
        "fila", (F.col("__offset") + F.col("__mid") - F.col("__first")).cast("bigint"))

    # Every file's first line must be the expected header.
    first_cell = F.regexp_replace(F.col(cols[0]), "^" + BOM, "")
    heads = numbered.filter((F.col("__block") == 0) & (F.col("fila") == 0))
    same = F.lit(True)
    for i, (c, name) in enumerate(zip(cols, header)):
        cell = first_cell if i == 0 else F.col(c)
        same = same & cell.eqNullSafe(F.lit(name))
    same = same & F.col("__fields").isNull()
    bad = heads.filter(~same).select("source_file").limit(5).collect()
    if bad:
        raise ValueError(f"unexpected header in {[r.source_file for r in bad]}")

    body = numbered.filter(F.col("fila") >= 1)
    wanted = list(keep) if keep is not None else list(header)
    index = {name: c for name, c in zip(header, cols)}
    over = F.coalesce(F.col("__fields") > len(header), F.lit(False))
    lines = body.filter(~over).select(
        "source_file", *part_cols, "fila",
        *[null_if_in(F.col(index[n]), null_tokens).alias(n) for n in wanted])
    rejects = body.filter(over).select(
        "source_file", *part_cols, "fila", F.lit("too_many_fields").alias("reason"))
    return CsvRead(lines, rejects)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a headed CSV with doubled quotes and untrimmed cells."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def append_rows(df: DataFrame, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Bulk-appends rows, keeping duplicates and nulls. ``fmt="jdbc"`` appends to
    the table named by ``path`` over the connection in ``options``."""
    if fmt == "jdbc":
        df.write.mode("append").format("jdbc").options(**(options or {})).option("dbtable", path).save()
    else:
        df.write.mode("append").format(fmt).options(**(options or {})).save(path)
