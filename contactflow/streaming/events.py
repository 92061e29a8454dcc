"""Signed webhook requests as a stream.

Each job reads a streaming DataFrame of captured requests (``event_id``,
``recibido``, ``body``, ``signature``), keeps its progress in a checkpoint
folder and writes to a sink that tolerates a replayed micro-batch, so a stop
and restart at any point neither loses nor repeats output:

* labelling is stateless and goes to a file sink partitioned by status;
* copies of a request are dropped within an hour of capture time. The watermark follows
  the capture time, which senders don't set, so an event with a wrong date in its body
  can't push out later ones, and deliveries count however late they are;
* counts per minute and the latest state of every call keep no other state: each
  micro-batch writes partial totals, and readers merge them (``streaming.partials``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contactflow.plans.events import decode_fields, label_events
from contactflow.streaming.partials import PartialTotals

KEEP_FOR = "1 hour"
CALL_STATE_SCHEMA = "id_llamada bigint, ultimo struct<ts: timestamp_ntz, event_id: bigint, evento: string, agente: bigint>, n_eventos bigint"
EVENT_COUNTS_SCHEMA = "minuto timestamp_ntz, evento string, n bigint"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_labelling(stream: DataFrame, key: bytes, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Labels every request (no state) into a Parquet sink partitioned by status."""
    labelled = label_events(stream, key).select("event_id", "recibido", "status")
    writer = (labelled.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink).partitionBy("status"))
    return _trigger(writer, available_now).start()


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str, keep_for: str = KEEP_FOR,
                 available_now: bool = True) -> StreamingQuery:
    """Keeps the first capture of every event id; state older than ``keep_for`` of
    capture time is dropped, since copies arrive seconds apart."""
    once = (stream.withColumn("__rt", F.col("recibido").cast("timestamp"))
            .withWatermark("__rt", keep_for).dropDuplicatesWithinWatermark(["event_id"])
            .select("event_id", "recibido", "body", "signature"))
    writer = (once.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _trigger(writer, available_now).start()


def _accepted_once(stream: DataFrame, key: bytes, keep_for: str) -> DataFrame:
    accepted = decode_fields(label_events(stream, key).filter(F.col("status") == "accepted"))
    return (accepted.withColumn("__rt", F.col("recibido").cast("timestamp"))
            .withWatermark("__rt", keep_for).dropDuplicatesWithinWatermark(["event_id"]))


def event_counts(path: str) -> PartialTotals:
    """Counts of events per minute of event time and type, kept under ``path``."""
    return PartialTotals(path, EVENT_COUNTS_SCHEMA, lambda rows: rows.groupBy("minuto", "evento").agg(F.sum("n").alias("n")))


def start_event_counts(stream: DataFrame, key: bytes, out: str, checkpoint: str,
                       keep_for: str = KEEP_FOR, available_now: bool = True) -> StreamingQuery:
    """Accepted events per minute of event time and type, each event id once."""
    minutes = (_accepted_once(stream, key, keep_for).filter(F.col("evento").isNotNull() & F.col("ts").isNotNull())
               .select(F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minuto"), "evento", F.lit(1).cast("long").alias("n")))
    writer = minutes.writeStream.outputMode("append").foreachBatch(event_counts(out).write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_event_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts per minute and type written so far by ``start_event_counts``."""
    return event_counts(out).read(spark)


def call_states(path: str) -> PartialTotals:
    """The latest event and the number of events of every call, kept under ``path``."""
    return PartialTotals(path, CALL_STATE_SCHEMA, lambda rows: rows.groupBy("id_llamada").agg(
        F.max_by("ultimo", F.struct("ultimo.ts", "ultimo.event_id")).alias("ultimo"), F.sum("n_eventos").alias("n_eventos")))


def start_call_state(stream: DataFrame, key: bytes, out: str, checkpoint: str,
                     keep_for: str = KEEP_FOR, available_now: bool = True) -> StreamingQuery:
    """Latest accepted event (by ts, then event id) and event count of every call,
    also of calls that receive events days apart."""
    events = (_accepted_once(stream, key, keep_for).filter(F.col("id_llamada").isNotNull())
              .select("id_llamada", F.struct("ts", "event_id", "evento", "agente").alias("ultimo"), F.lit(1).cast("long").alias("n_eventos")))
    writer = events.writeStream.outputMode("append").foreachBatch(call_states(out).write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_call_state(spark: SparkSession, out: str) -> DataFrame:
    """The state of every call written so far by ``start_call_state``."""
    return call_states(out).read(spark).select("id_llamada", "ultimo.evento", "ultimo.agente", "ultimo.ts", "n_eventos")
