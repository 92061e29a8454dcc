"""CSV reading: file order across splits, tokens, quoting, headers and overflow."""

import os

import pytest

from contactflow.sources.csv import read_csv, write_csv


def _write(path, text, bom=False):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("\ufeff" if bom else "") + text)


def test_reads_text_exactly_and_nulls_tokens(spark, workdir):
    # Made-up file with quoting, tokens, spaces and leading zeros.
    _write(f"{workdir}/a.csv",
           'id,name,phone\n'
           '007,"Ruiz, Ana",NA\n'
           ' 8 ,"say ""hi""",\n'
           '9,N/A,  0155 \n'
           '10,"",#N/A N/A\n', bom=True)
    got = read_csv(spark, f"{workdir}/a.csv", ["id", "name", "phone"]).lines.orderBy("fila").collect()
    assert [(r.fila, r.id, r.name, r.phone) for r in got] == [
        (1, "007", "Ruiz, Ana", None), (2, " 8 ", 'say "hi"', None), (3, "9", None, "  0155 "),
        (4, "10", None, None)]


def test_line_numbers_survive_many_splits(spark, workdir):
    lines = "\n".join(f"{i},v{i}" for i in range(1, 20001))
    _write(f"{workdir}/big.csv", "k,v\n" + lines + "\n")
    _write(f"{workdir}/small.csv", "k,v\n1,x\n2,y\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        res = read_csv(spark, [f"{workdir}/big.csv", f"{workdir}/small.csv"], ["k", "v"]).lines
        rows = res.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = [r for r in rows if r.source_file.endswith("big.csv")]
    assert len(big) == 20000 and all(int(r.k) == r.fila for r in big)
    small = sorted((r.fila, r.v) for r in rows if r.source_file.endswith("small.csv"))
    assert small == [(1, "x"), (2, "y")]


def test_overflowing_lines_are_rejected(spark, workdir):
    _write(f"{workdir}/o.csv", "a,b\n1,2\n3,4,5\n6\n")
    res = read_csv(spark, f"{workdir}/o.csv", ["a", "b"])
    assert [(r.fila, r.a, r.b) for r in res.lines.orderBy("fila").collect()] == [(1, "1", "2"), (3, "6", None)]
    assert [(r.fila, r.reason) for r in res.rejects.collect()] == [(2, "too_many_fields")]


def test_header_rules(spark, workdir):
    with pytest.raises(ValueError, match="repeated"):
        read_csv(spark, workdir, ["a", "A"])
    _write(f"{workdir}/h.csv", "x,y\n1,2\n")
    with pytest.raises(ValueError, match="unexpected header"):
        read_csv(spark, f"{workdir}/h.csv", ["a", "b"]).lines.collect()
    with pytest.raises(ValueError, match="required"):
        read_csv(spark, f"{workdir}/h.csv", required=["x", "correo"])
    got = read_csv(spark, f"{workdir}/h.csv", keep=["y"]).lines.collect()
    assert [(r.fila, r.y) for r in got] == [(1, "2")]
    _write(f"{workdir}/r.csv", "a,b,A\n1,2,3\n")
    with pytest.raises(ValueError, match="repeated"):
        read_csv(spark, f"{workdir}/r.csv")


def test_written_csv_reads_back(spark, workdir):
    df = spark.createDataFrame([(" a ", 'q"uote', None), ("b,c", "", "x")], "p string, q string, r string")
    write_csv(df.coalesce(1), f"{workdir}/w")
    got = read_csv(spark, f"{workdir}/w", ["p", "q", "r"]).lines.orderBy("fila").collect()
    assert [(r.p, r.q, r.r) for r in got] == [(" a ", 'q"uote', None), ("b,c", None, "x")]


def test_empty_extra_fields_are_rejected_too(spark, workdir):
    path = f"{workdir}/extra.csv"
    with open(path, "w") as f:
        f.write('a,b\n1,2\n3,4,,LOST\n5,6,\n"7,x","8"\n9\n')
    res = read_csv(spark, path)
    assert [(r.a, r.b) for r in res.lines.orderBy("fila").collect()] == [("1", "2"), ("7,x", "8"), ("9", None)]
    assert sorted(r.fila for r in res.rejects.collect()) == [2, 3]


def test_quoted_line_breaks_survive(spark, workdir):
    path = f"{workdir}/breaks.csv"
    with open(path, "w") as f:
        f.write('a,b\n"one\ntwo",2\n3,"x\n,y",z\n')
    res = read_csv(spark, path, multi_line=True)
    assert [(r.a, r.b) for r in res.lines.collect()] == [("one\ntwo", "2")]
    assert res.rejects.count() == 1


def test_long_quoted_fields_in_lines_of_any_length(spark, workdir):
    long = "x, " * 300_000
    _write(f"{workdir}/long.csv", f'a,b,c\n"{long}"\n1,"{long}""{long}",3\n1,2,3,"{long}"\n4,5,6\n')
    read = read_csv(spark, f"{workdir}/long.csv", ["a", "b", "c"])
    got = {r.fila: (r.a, r.b, r.c) for r in read.lines.collect()}
    assert got == {1: (long, None, None), 2: ("1", f'{long}"{long}', "3"), 4: ("4", "5", "6")}
    assert [(r.fila, r.reason) for r in read.rejects.collect()] == [(3, "too_many_fields")]
