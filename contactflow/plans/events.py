"""Signed webhook requests: verification, decoding and the reports built on them.

A request is ``accepted`` when its signature equals the lower-case hex
HMAC-SHA256 of the raw body under the shared key and the body is one strict
JSON value. Requests captured twice share ``event_id`` and are identical;
reports count each event once. All checks are stateless column expressions,
so the same functions label a batch table or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions.cleaning import parse_timestamp
from contactflow.functions.signing import json_field, key_table, signature_status, signature_status_by_key, with_valid_key

FINISHED = "llamada.finalizada"


def label_events(events: DataFrame, key: bytes) -> DataFrame:
    """Every request with its ``status``; the body is never altered."""
    keys = key_table(events.sparkSession, key)
    return events.withColumn("status", signature_status(F.col("body"), F.col("signature"), keys))


def ingest_signed_events(events: DataFrame, key: bytes) -> DataFrame:
    """One row per captured request: event id, capture time and status."""
    return label_events(events, key).select("event_id", "recibido", "status")


def verify_with_key_history(events: DataFrame, history: DataFrame) -> DataFrame:
    """Every request's status under the key that was valid when it was captured, and that
    key's first day. Later keys never change the status of old requests."""
    return (with_valid_key(events, F.col("recibido").cast("timestamp_ntz"), history, "__key")
            .select("event_id", "recibido", signature_status_by_key(F.col("body"), F.col("signature"), F.col("__key")).alias("status"),
                    F.col("__key.desde").cast("date").alias("clave_desde")))


def decode_fields(accepted: DataFrame) -> DataFrame:
    """Typed payload fields of accepted requests (body parsed as JSON).

    The fields mention the parsed body many times, and filters on them repeat them. ``explode``
    of a single value makes it a column that Spark computes once for each request.
    """
    body = accepted.select("event_id", "recibido", F.explode(F.array(F.try_parse_json(F.col("body").cast("string")))).alias("__v"))
    texts = body.withColumn("__ts", json_field(F.col("__v"), "ts", "string"))
    moment = F.transform(F.array("__ts"), lambda text: F.when(F.substring(text, 11, 1) == "T", parse_timestamp(text)))
    v = F.col("__v")
    return texts.select("*", F.explode(moment).alias("ts")).select(
        "event_id", "recibido",
        json_field(v, "evento", "string").alias("evento"),
        json_field(v, "id_llamada", "integer").alias("id_llamada"),
        json_field(v, "agente", "integer").alias("agente"),
        "ts",
        json_field(v, "duracion", "integer").alias("duracion"),
        json_field(v, "nota", "string").alias("nota"))


def accepted_events(events: DataFrame, key: bytes) -> DataFrame:
    """Decoded accepted events, one row per event id (copies are identical)."""
    acc = label_events(events, key).filter(F.col("status") == "accepted")
    once = acc.dropDuplicates(["event_id"])
    return decode_fields(once)


def decode_event_payloads(events: DataFrame, key: bytes) -> DataFrame:
    return accepted_events(events, key)


def event_status_per_hour(events: DataFrame, key: bytes) -> DataFrame:
    """Distinct requests per capture hour and status."""
    lab = label_events(events.select("event_id", "recibido", "body", "signature"), key)
    return (lab.groupBy(F.date_trunc("hour", "recibido").cast("timestamp_ntz").alias("hora"), "status")
            .agg(F.count_distinct("event_id").alias("n")))


def latest_call_events(events: DataFrame, key: bytes) -> DataFrame:
    """Per call id: the latest accepted event (by ts, then event id) and the event count."""
    acc = accepted_events(events, key).filter(F.col("id_llamada").isNotNull())
    order = F.struct("ts", "event_id")
    return acc.groupBy("id_llamada").agg(
        F.max_by("evento", order).alias("evento"),
        F.max_by("agente", order).alias("agente"),
        F.max_by("ts", order).alias("ts"),
        F.count(F.lit(1)).alias("n_eventos"))


def apply_call_events(calls: DataFrame, events: DataFrame, key: bytes) -> DataFrame:
    """The call log with each call's in-call flag set from its latest accepted event:
    false after ``llamada.finalizada``, true after any other event."""
    latest = latest_call_events(events, key).select(
        "id_llamada", (~F.col("evento").eqNullSafe(FINISHED)).alias("__flag"), F.lit(True).alias("__hit"))
    j = calls.join(latest, "id_llamada", "left")
    return j.select(*[F.when(F.col("__hit"), F.col("__flag")).otherwise(F.col(c)).alias(c)
                      if c == "en_llamada" else F.col(c) for c in calls.columns])


def delivery_lag_quantiles(events: DataFrame, key: bytes, accuracy: int = 10_000) -> DataFrame:
    """Per capture day: accepted events and approximate median and 99th percentile
    of the delivery lag in seconds (relative rank error about 1/accuracy)."""
    acc = accepted_events(events, key).filter(F.col("ts").isNotNull())
    lag = F.expr("CAST(timestampdiff(SECOND, ts, recibido) AS BIGINT)")
    d = acc.select(F.to_date("recibido").alias("dia"), lag.alias("lag"))
    g = d.groupBy("dia").agg(
        F.count(F.lit(1)).alias("eventos"),
        F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("q"))
    return g.select("dia", "eventos", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p99"))


def event_counts_per_minute(events: DataFrame, key: bytes) -> DataFrame:
    """Accepted events per minute of event time and event type."""
    acc = accepted_events(events, key).filter(F.col("ts").isNotNull() & F.col("evento").isNotNull())
    return (acc.groupBy(F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minuto"), "evento")
            .agg(F.count(F.lit(1)).alias("n")))


def call_event_discrepancies(calls: DataFrame, accepted: DataFrame) -> DataFrame:
    """Calls on which the log and the decoded accepted events disagree, a row per reason.

    ``sin_registro``: the log lacks the call. ``otro_agente``: the last event names
    another agent. ``sin_cierre``: the last event ends the call, but the log has no
    end. ``cierre_sin_evento``: the log has an end that no event reports.
    """
    order = F.struct("ts", "event_id")
    events = accepted.filter(F.col("id_llamada").isNotNull()).groupBy("id_llamada").agg(
        F.max_by(F.struct("event_id", "evento", "agente"), order).alias("last"),
        F.coalesce(F.bool_or(F.col("evento") == FINISHED), F.lit(False)).alias("closed"))
    j = events.join(calls.select("id_llamada", "id_usuario", "fin", F.lit(True).alias("logged")), "id_llamada", "left")
    reasons = F.when(F.col("logged").isNull(), F.array(F.lit("sin_registro"))).otherwise(F.array_compact(F.array(
        F.when(F.col("last.agente") != F.col("id_usuario"), "otro_agente"),
        F.when((F.col("last.evento") == FINISHED) & F.col("fin").isNull(), "sin_cierre"),
        F.when(F.col("fin").isNotNull() & ~F.col("closed"), "cierre_sin_evento"))))
    return j.select("id_llamada", F.explode(reasons).alias("motivo"), F.col("last.event_id").alias("event_id"))
