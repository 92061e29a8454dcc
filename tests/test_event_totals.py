"""Running totals of the event streams: wrong dates, restarts, snapshots. All events are made up for the test."""

import datetime as dt
import hashlib
import hmac
import json
import os

from pyspark.sql import functions as F

from contactflow.streaming import events as st
from contactflow.streaming.partials import PartialTotals

KEY = b"key of the test"
REQUESTS = "event_id long, recibido timestamp_ntz, body binary, signature string"


def _request(event_id, captured, ts, call=1):
    body = json.dumps({"evento": "llamada.iniciada", "id_llamada": call, "agente": 3, "ts": ts}).encode()
    return event_id, captured, body, hmac.new(KEY, body, hashlib.sha256).hexdigest()


def test_event_with_a_date_far_ahead_changes_nothing_for_later_ones(spark, workdir):
    at = dt.datetime(2024, 5, 1, 12)
    batches = [[_request(1, at, "2099-01-01T00:00:00", call=9)],
               [_request(2, at + dt.timedelta(minutes=1), "2024-05-01T12:01:00"), _request(2, at + dt.timedelta(minutes=1), "2024-05-01T12:01:00")],
               [_request(3, at + dt.timedelta(hours=8), "2024-05-01T12:01:30")]]  # more than seven hours late
    schema = spark.createDataFrame([], REQUESTS).schema
    for i, rows in enumerate(batches):  # a start for each batch, from the same checkpoint
        spark.createDataFrame(rows, REQUESTS).coalesce(1).write.parquet(f"{workdir}/in/part={i}")
        stream = spark.readStream.schema(schema).parquet(f"{workdir}/in/*")
        st.start_event_counts(stream, KEY, f"{workdir}/counts", f"{workdir}/counts-ck").awaitTermination()
        st.start_call_state(stream, KEY, f"{workdir}/calls", f"{workdir}/calls-ck").awaitTermination()
    counts = {(r.minuto, r.n) for r in st.read_event_counts(spark, f"{workdir}/counts").collect()}
    assert counts == {(dt.datetime(2099, 1, 1), 1), (dt.datetime(2024, 5, 1, 12, 1), 2)}
    calls = {(r.id_llamada, r.ts, r.n_eventos) for r in st.read_call_state(spark, f"{workdir}/calls").collect()}
    assert calls == {(9, dt.datetime(2099, 1, 1), 1), (1, dt.datetime(2024, 5, 1, 12, 1, 30), 2)}


def test_snapshots_replace_older_batches(spark, workdir):
    totals = PartialTotals(f"{workdir}/totals", "k int, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), block=3)

    def batch(i):
        return spark.createDataFrame([(0, 1), (i, 1), (i, 1)], "k int, n long")

    def read():
        return {r.k: r.n for r in totals.read(spark).collect()}

    for i in range(1, 8):
        totals.write(batch(i), i)
        totals.write(batch(i), i)  # run again after a stop
        assert read() == {0: i} | {k: 2 for k in range(1, i + 1)}
    files = totals.read(spark).inputFiles()
    assert any("before=6" in f for f in files) and not any("block=0" in f or "block=1" in f or "before=3" in f for f in files)

    # a stop while the snapshot was written: it has no mark and doesn't count
    os.remove(f"{workdir}/totals/snapshots/before=6/_SUCCESS")
    assert read() == {0: 7} | {k: 2 for k in range(1, 8)}
