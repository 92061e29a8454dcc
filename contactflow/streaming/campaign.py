"""Loading campaign files as they arrive, with Structured Streaming.

Each micro-batch holds whole files. ``foreachBatch`` runs the batch load on
them against the state left by earlier batches and appends its results to
per-batch folders of an output log:

* ``contacts/batch=N``  - the winning clean record of every key in the batch,
* ``enrolments/batch=N`` - new enrolments, ids continuing from the last batch,
* ``details/batch=N``    - their attribute rows,
* ``countries/batch=N``  - campaign-country pairs named by the batch,
* ``rejects/batch=N``    - lines not applied, with the reason,
* ``meta/batch=N``       - the largest enrolment id so far, written last.

A replayed batch (after a stop or a lost executor) overwrites its own
folders and reads the same earlier state, so it gives the same ids; the
source checkpoint remembers which files were loaded. Current tables are
read by merging the stored tables with the log (last batch wins per key),
which costs each batch only the size of its own files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contactflow.operators.ids import number_rows
from contactflow.plans import campaign_load as cl
from contactflow.session import path_exists


class CampaignStreamLoader:
    """The ``foreachBatch`` function of a campaign-file stream."""

    def __init__(self, paises: DataFrame, centros: DataFrame, campania_eos: DataFrame, out: str):
        self.paises = paises
        self.centros = centros
        self.campania_eos = campania_eos
        self.out = out.rstrip("/")

    def _previous_max(self, spark: SparkSession, batch_id: int) -> int:
        meta = f"{self.out}/meta"
        if path_exists(spark, meta):
            earlier = spark.read.parquet(meta).filter(F.col("batch") < batch_id)
            top = earlier.agg(F.max_by("max_id", "batch")).first()[0]
            if top is not None:
                return int(top)
        base = self.campania_eos.agg(F.max("id_campania_eo")).first()[0]
        return int(base or 0)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = lines.persist()
        try:
            start = self._previous_max(spark, batch_id)
            kept = cl.kept_lines(lines).select("subido_en", "archivo", "fila", "id_empresario", "id_campania")
            enrol = number_rows(kept, cl.LINE_ORDER, "id_campania_eo", start=start + 1)

            def put(df: DataFrame, name: str) -> None:
                df.write.mode("overwrite").parquet(f"{self.out}/{name}/batch={batch_id}")

            named = cl.kept_lines(lines).select("pais", "id_campania").distinct()
            outputs = {
                "contacts": cl.winning_records(lines, self.paises, self.centros),
                "enrolments": enrol.select("id_campania_eo", "id_empresario", "id_campania"),
                "details": cl.new_details(lines, enrol),
                "countries": named.join(self.paises.select(F.col("nombre").alias("pais"), "id_pais"), "pais")
                .select("id_pais", "id_campania").distinct(),
                "rejects": cl.load_rejects(lines),
            }
            # The outputs are independent Spark jobs; submitting them together lets
            # the scheduler fill the cores one of them leaves idle.
            with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
                for done in [pool.submit(put, df, name) for name, df in outputs.items()]:
                    done.result()
            top = enrol.agg(F.max("id_campania_eo")).first()[0]
            # Written last, once every output of the batch is in place.
            put(spark.createDataFrame([(int(top if top is not None else start),)], "max_id long"), "meta")
        finally:
            lines.unpersist()


def start_campaign_stream(stream: DataFrame, paises: DataFrame, centros: DataFrame,
                          campania_eos: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Starts loading the files of ``stream`` (campaign-file lines) into the log at ``out``."""
    loader = CampaignStreamLoader(paises, centros, campania_eos, out)
    writer = stream.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _log(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    path = f"{out.rstrip('/')}/{name}"
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema + ", batch int")


def current_contacts(spark: SparkSession, empresarios: DataFrame, out: str) -> DataFrame:
    """The contact table after every loaded batch: the newest record per key wins."""
    log = _log(spark, out, "contacts", ", ".join(f"{c} {t}" for c, t in empresarios.select(
        *cl.CONTACT_COLUMNS).dtypes))
    newest = log.groupBy("id_empresario").agg(
        F.max_by(F.struct(*cl.CONTACT_VALUES), "batch").alias("r"))
    records = newest.select("id_empresario", *[F.col("r")[c].alias(c) for c in cl.CONTACT_VALUES])
    kept = empresarios.select(*cl.CONTACT_COLUMNS).join(records.select("id_empresario"), "id_empresario",
                                                        "left_anti")
    return kept.unionByName(records)


def current_enrolments(spark: SparkSession, campania_eos: DataFrame, out: str) -> DataFrame:
    log = _log(spark, out, "enrolments", "id_campania_eo long, id_empresario string, id_campania long")
    return campania_eos.select("id_campania_eo", "id_empresario", "id_campania").unionByName(log.drop("batch"))


def current_details(spark: SparkSession, detalle_contactos: DataFrame, out: str) -> DataFrame:
    """The attribute table after every loaded batch; equal rows are all kept."""
    log = _log(spark, out, "details", "nombre_detalle string, valor_detalle string, id_campania_eo long")
    return detalle_contactos.select("nombre_detalle", "valor_detalle", "id_campania_eo").unionByName(log.drop("batch"))


def current_countries(spark: SparkSession, campanias_paises: DataFrame, out: str) -> DataFrame:
    """The campaign-country pairs after every loaded batch, each once."""
    log = _log(spark, out, "countries", "id_pais long, id_campania long")
    return campanias_paises.select("id_pais", "id_campania").unionByName(log.drop("batch")).distinct()
