"""Signed-event jobs against published HMAC vectors and a brute-force Python version."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contactflow import jobs
from contactflow.functions.signing import hmac_sha256_hex, is_strict_json, key_table
from contactflow.plans import events as ev
from tests import events_reference as ref

KEY = os.environ["CONTACTFLOW_WEBHOOK_KEY"].encode()


def _table(scale):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], scale, "webhook_eventos.parquet")).to_pylist()


@pytest.mark.parametrize("key,msg,digest", [
    (b"Jefe", b"what do ya want for nothing?",
     "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"),
    (b"\xaa" * 131, b"Test Using Larger Than Block-Size Key - Hash Key First",
     "60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54"),
])
def test_hmac_matches_rfc4231(spark, key, msg, digest):
    keys = key_table(spark, key)
    df = spark.createDataFrame([(bytearray(msg),)], "m binary")
    out = df.select(hmac_sha256_hex(F.col("m"), keys.select("ipad").scalar(),
                                    keys.select("opad").scalar()).alias("h")).first().h
    assert out == digest


def test_strict_json_rules(spark):
    # Made-up bodies covering each rule.
    cases = {b'{"a": 1}': True, b' {"a": 1} \n': True, b"[1, 2]": True, b'"x"': True,
             b'{"a": 1} x': False, b'{"a": 1, "a": 2}': False, b"NaN": False, b"": False,
             b"1, 2": False, b'{"a": 1': False, b"\xff\xfe": False, b'{"a": "\xc3\xb1"}': True,
             b"1 ] , [ 2": False, b'1 } , { "v": 2': False}
    df = spark.createDataFrame([(bytearray(k),) for k in cases], "b binary")
    got = {bytes(r.b): r.ok for r in df.select("b", is_strict_json(F.col("b")).alias("ok")).collect()}
    assert got == cases


def test_key_stays_out_of_plans(spark, sf001):
    df = jobs.ingest_signed_events(spark, sf001)
    plan = df._jdf.queryExecution().toString()
    pads = [p.hex() for p in __import__("contactflow.functions.signing", fromlist=["x"]).hmac_pads(KEY)]
    assert KEY.decode() not in plan
    assert all(p not in plan.lower() for p in pads)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statuses_match_python(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = _table(scale)
    expected = Counter((r["event_id"], ref.status(r["body"], r["signature"], KEY)) for r in rows)
    got = Counter((r.event_id, r.status) for r in jobs.ingest_signed_events(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoded_payloads_match_python(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = {}
    for r in _table(scale):
        if ref.status(r["body"], r["signature"], KEY) == "accepted":
            expected[r["event_id"]] = dict(ref.decoded(r["body"]), recibido=r["recibido"])
    got = {r.event_id: r.asDict() for r in jobs.decode_event_payloads(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert {f: g[f] for f in e} == e


def _latest(scale):
    per_call = defaultdict(dict)
    for r in _table(scale):
        if ref.status(r["body"], r["signature"], KEY) != "accepted":
            continue
        d = ref.decoded(r["body"])
        if d["id_llamada"] is None:
            continue
        per_call[d["id_llamada"]][r["event_id"]] = d
    out = {}
    for call, evs in per_call.items():
        def order(item):
            eid, d = item
            return (d["ts"] is not None, d["ts"] or 0, eid)
        eid, d = max(evs.items(), key=order)
        out[call] = (d["evento"], d["agente"], d["ts"], len(evs))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_call_state_and_flag_merge(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = _latest(scale)
    got = {r.id_llamada: (r.evento, r.agente, r.ts, r.n_eventos)
           for r in jobs.call_state_from_events(spark, folder).collect()}
    assert got == expected
    calls = pq.read_table(os.path.join(folder, "registro_llamadas.parquet")).to_pylist()
    merged = {r.id_llamada: r.asDict() for r in jobs.apply_call_events(spark, folder).collect()}
    assert len(merged) == len(calls)
    for c in calls:
        want = dict(c)
        if c["id_llamada"] in expected:
            want["en_llamada"] = expected[c["id_llamada"]][0] != "llamada.finalizada"
        assert merged[c["id_llamada"]] == want


def test_status_per_hour_counts_each_event_once(spark, sf001):
    rows = _table("sf0.01")
    seen = {}
    for r in rows:
        hour = r["recibido"].replace(minute=0, second=0, microsecond=0)
        seen[(hour, ref.status(r["body"], r["signature"], KEY), r["event_id"])] = 1
    expected = Counter((h, s) for (h, s, _) in seen)
    got = {(r.hora, r.status): r.n for r in jobs.event_status_per_hour(spark, sf001).collect()}
    assert got == dict(expected)


def test_event_counts_per_minute(spark, sf001):
    per = {}
    for r in _table("sf0.01"):
        if ref.status(r["body"], r["signature"], KEY) == "accepted":
            d = ref.decoded(r["body"])
            if d["ts"] is not None and d["evento"] is not None:
                per[r["event_id"]] = (d["ts"].replace(second=0), d["evento"])
    expected = Counter(per.values())
    got = {(r.minuto, r.evento): r.n for r in jobs.event_counts_per_minute(spark, sf001).collect()}
    assert got == dict(expected)


def test_each_body_is_parsed_once_for_its_fields(spark):
    # Made-up requests.
    bodies = ['{"evento":"a","ts":"2024-02-29T10:11:12","id_llamada":7}', '{"evento":"b","ts":"2024-02-29"}', '{"evento":1,"ts":"2024-02-30T10:11:12"}', "[]"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "event_id long, body string").selectExpr(
        "event_id", "timestamp_ntz'2024-03-01' recibido", "cast(body as binary) body")
    got = ev.decode_fields(rows)
    assert [(r.event_id, r.evento, r.id_llamada, str(r.ts)) for r in got.orderBy("event_id").collect()] == [
        (0, "a", 7, "2024-02-29 10:11:12"), (1, "b", None, "None"), (2, None, None, "None"), (3, None, None, "None")]
    known = got.filter(F.col("ts").isNotNull() & F.col("evento").isNotNull()).select("ts", "evento")
    assert known._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    return hi >= exact - 0.01 * n and lo <= exact + 0.01 * n


def test_delivery_lag_quantiles_within_rank_error(spark, sf001):
    per_day = defaultdict(dict)
    for r in _table("sf0.01"):
        if ref.status(r["body"], r["signature"], KEY) == "accepted":
            d = ref.decoded(r["body"])
            if d["ts"] is not None:
                lag = int((r["recibido"] - d["ts"]).total_seconds())
                per_day[r["recibido"].date()][r["event_id"]] = lag
    got = jobs.delivery_lag_quantiles(spark, sf001).collect()
    assert {r.dia for r in got} == set(per_day)
    for r in got:
        lags = list(per_day[r.dia].values())
        assert r.eventos == len(lags)
        assert _rank_ok(lags, 0.5, r.p50) and _rank_ok(lags, 0.99, r.p99)
