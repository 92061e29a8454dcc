"""CSV files that lie in a table, one row per file with its bytes.

Files may differ in their columns and their order. Each is parsed where it lies,
in the task that reads its row, and leaves as records of one common shape.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_CELLS = pa.list_(pa.struct([("nombre", pa.string()), ("valor", pa.string())]))


def parse_csv_files(files: DataFrame, names: Sequence[str], content_col: str = "contenido",
                    fixed: int | None = None) -> DataFrame:
    """One row per record of the UTF-8 CSV files in ``content_col``.

    Columns: the other columns of ``files``; ``fila``, the record's 1-based position
    after the header; ``sobran``, true if it has more fields than the header, empty
    ones included; ``names``, found by the header among the first ``fixed`` columns
    (by default all); and ``atributos``, names and cells of the columns after these.
    Text is kept exactly, missing last fields are null. Empty lines are no records,
    and an empty or null file has none. A header that lacks a name fails the read.
    """
    carried = [c for c in files.columns if c != content_col]
    schema = T.StructType([files.schema[c] for c in carried])
    schema = schema.add("fila", "long").add("sobran", "boolean")
    for name in names:
        schema = schema.add(name, "string")
    schema = schema.add("atributos", T.ArrayType(T.StructType().add("nombre", "string").add("valor", "string")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for i in range(batch.num_rows):
                content = batch.column(len(carried))[i].as_py() or b""
                records = filter(None, csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline="")))
                header = next(records, None)
                if header is None:
                    continue
                known = header[:fixed]
                if not set(names) <= set(known):
                    raise ValueError(f"header lacks columns: {sorted(set(names) - set(known))}")
                at = [known.index(name) for name in names]
                free = range(len(known), len(header))
                for part in batched(enumerate(records, 1), 5000):
                    rows = [record + [None] * (len(header) - len(record)) for _, record in part]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(c)[i].as_py()] * len(part), batch.column(c).type) for c in range(len(carried))]
                        + [pa.array([n for n, _ in part], pa.int64()), pa.array([len(row) > len(header) for row in rows])]
                        + [pa.array([row[c] for row in rows], pa.string()) for c in at]
                        + [pa.array([[{"nombre": header[c], "valor": row[c]} for c in free] for row in rows], _CELLS)],
                        schema.names)

    return files.select(*carried, content_col).mapInArrow(run, schema)
