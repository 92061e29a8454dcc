"""Operator laws: idempotent mutations, ids independent of partitioning, reshaping counts,
scans equal to single-task windows, a JDBC round trip on embedded Derby, and appends
that keep repeated rows and nulls."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from contactflow.functions.cleaning import (
    clamp_enum, is_missing, parse_timestamp, parse_user_id, strip_literal, text_or_default, to_nullable_long,
)
from contactflow.operators.dedup import dedup_by_key
from contactflow.operators.mutations import (
    insert_if_absent, insert_with_keys, split_rejects, update_all, update_by_key, upsert,
)
from contactflow.operators.scan import prefix_scan
from contactflow.sources.csv import append_rows
from contactflow.sources.tables import read_table


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_scalar_cleaning(spark):
    # Made-up cells covering tokens, whole numbers, dates and enums.
    rows = [("30.0", "2024-02-30", "M", "a,b", " 12.0 "), ("20", "3/7/2024", "Femenino", None, "12.5"),
            ("10.5", "2024-07-01 08:00:00", None, "NaN", "٣٤"), ("20%", "no-date", "Default", ",", "7")]
    df = spark.createDataFrame(rows, "d string, f string, s string, n string, u string")
    out = df.select(to_nullable_long("d").alias("d"), parse_timestamp("f").cast("string").alias("f"),
                    clamp_enum("s").alias("s"), text_or_default(strip_literal("n")).alias("n"),
                    is_missing("n").alias("m"), parse_user_id("u").alias("u")).collect()
    assert [tuple(r) for r in out] == [
        (30, None, "Default", "ab", False, 12), (20, "2024-03-07 00:00:00", "Femenino", "", True, None),
        (None, "2024-07-01 08:00:00", "Default", "NaN", True, None), (None, None, "Default", "", False, 7)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000)), min_size=1, max_size=60))
def test_dedup_picks_first_and_last(spark, rows):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], "k int, v int, o int")
    first = {r.k: r.v for r in dedup_by_key(df, ["k"], ["o"], "first").collect()}
    last = {r.k: r.v for r in dedup_by_key(df, ["k"], ["o"], "last").collect()}
    exp_first, exp_last = {}, {}
    for k, v in rows:
        exp_first.setdefault(k, v)
        exp_last[k] = v
    assert first == exp_first and last == exp_last


def test_mutations_are_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, w int")
    src = spark.createDataFrame([(2, None, None), (3, "c", 30)], "k int, v string, w int")
    once = upsert(target, src, ["k"])
    assert _set(once) == [(1, "a", 10), (2, None, None), (3, "c", 30)]
    assert _set(upsert(once, src, ["k"])) == _set(once)
    pairs = spark.createDataFrame([(1, 68), (2, 68), (1, 68)], "p int, c int")
    stored = spark.createDataFrame([(1, 68)], "p int, c int")
    grown = insert_if_absent(stored, pairs)
    assert _set(grown) == [(1, 68), (2, 68)] and _set(insert_if_absent(grown, pairs)) == _set(grown)
    ch = spark.createDataFrame([(1, None), (9, "z")], "k int, v string")
    upd = update_by_key(target, ch, "k", ["v"])
    assert _set(upd) == [(1, None, 10), (2, "b", 20)]
    assert _set(update_by_key(upd, ch, "k", ["v"])) == _set(upd)
    assert _set(update_all(target, {"w": 0})) == [(1, "a", 0), (2, "b", 0)]
    eos = spark.createDataFrame([(7, "x")], "id bigint, e string")
    new = insert_with_keys(eos, spark.createDataFrame([(3, "p"), (1, "q")], "o int, e string"), "id", ["o"])
    assert _set(new.select("o", "id")) == [(1, 8), (3, 9)]
    ok, bad = split_rejects(target, [("big", F.col("w") > 15)])
    assert ok.count() + bad.count() == target.count() and [r.reason for r in bad.collect()] == ["big"]


def test_prefix_scan_equals_window(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), F.col("id").alias("o"),
                                  ((F.col("id") * 7919) % 1000).alias("v"))
    got = {(r.g, r.o): (r.mx, r.sm) for r in prefix_scan(
        prefix_scan(df, ["g"], ["o"], "v", "mx", "max"), ["g"], ["o"], "v", "sm", "sum", inclusive=True).collect()}
    w = Window.partitionBy("g").orderBy("o")
    ref = df.select("g", "o", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("sm"))
    assert got == {(r.g, r.o): (r.mx, r.sm) for r in ref.collect()}


def test_jdbc_round_trip_on_embedded_derby(spark, workdir):
    url = f"jdbc:derby:{workdir}/derby;create=true"
    opts = {"url": url, "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(1, "México"), (2, None)], "id_pais int, nombre string")
    df.write.format("jdbc").options(**opts).option("dbtable", "PAISES").mode("overwrite").save()
    back = read_table(spark, "PAISES", ["ID_PAIS", "NOMBRE"], fmt="jdbc", options=opts)
    assert _set(back) == [(1, "México"), (2, None)]


def test_append_rows_keeps_repeats_and_nulls(spark, workdir):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id_campania_eo long, valor string")
    append_rows(rows, f"{workdir}/detalle")
    append_rows(rows, f"{workdir}/detalle")
    back = spark.read.parquet(f"{workdir}/detalle")
    assert _set(back) == sorted([(1, "x")] * 4 + [(2, None)] * 2, key=repr)
    opts = {"url": f"jdbc:derby:{workdir}/derby-append;create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows.limit(0).write.format("jdbc").options(**opts).option("dbtable", "DETALLE").mode("overwrite").save()
    append_rows(rows, "DETALLE", fmt="jdbc", options=opts)
    append_rows(rows, "DETALLE", fmt="jdbc", options=opts)
    assert read_table(spark, "DETALLE", ["ID_CAMPANIA_EO"], fmt="jdbc", options=opts).count() == 6
