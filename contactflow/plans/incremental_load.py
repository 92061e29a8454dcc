"""Campaign loads that remember which files they have loaded.

Every run may be given all files there are: it skips those in the ledger, so nobody is
enrolled twice. The ledger is one of the tables that a run publishes in one step, hence a
run that stops halfway can be repeated, and of two runs at the same time the second starts
again with the tables and ids that the first one left.

``load_alongside`` is for loads that run at the same time: each reserves its enrolment ids
first, writes its rows once, and repeats only the short step that merges contacts. Whatever
the order in which loads end, a contact's record comes from the last uploaded file that holds it.

A file loaded by mistake can be taken back: ``undo_file`` leaves the tables as if it had
never been loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators.ids import number_rows
from contactflow.plans import campaign_load as cl
from contactflow.session import new_work_path
from contactflow.sources.versions import Version, VersionTaken, newest_version, version

LEDGER = "archivos_cargados"
#: Which line of which file gave each enrolment.
ENROLLED = "lineas_inscritas"
#: The file that each contact's record comes from; stored contacts have none.
ORIGINS = "origen_empresarios"
#: The last enrolment id that each load at the same time as others has set aside.
RESERVED = "ids_reservados"
_ENROLLED = ("archivo", "fila", "id_empresario", "id_campania", "id_campania_eo")
TABLES = ("empresarios", "campania_eos", "detalle_contactos", "campanias_paises")


def start_store(spark: SparkSession, root: str, empresarios: DataFrame, campania_eos: DataFrame, detalle_contactos: DataFrame,
                campanias_paises: DataFrame, buckets: int = 64) -> Version:
    """The first version, from tables that no ledger was kept for."""
    first = newest_version(spark, root)
    if first.number:
        raise ValueError(f"{root} holds tables already")
    return first.publish({
        "empresarios": first.upserted("empresarios", empresarios.select(*cl.CONTACT_COLUMNS), ["id_empresario"], buckets),
        "campania_eos": first.appended("campania_eos", campania_eos.select("id_campania_eo", "id_empresario", "id_campania")),
        "detalle_contactos": first.appended("detalle_contactos", detalle_contactos.select("nombre_detalle", "valor_detalle", "id_campania_eo")),
        "campanias_paises": first.appended("campanias_paises", campanias_paises.select("id_pais", "id_campania").distinct()),
        LEDGER: first.appended(LEDGER, spark.createDataFrame([], "archivo string, aceptado boolean")),
        ENROLLED: first.appended(ENROLLED, spark.createDataFrame(
            [], "archivo string, fila long, id_empresario string, id_campania long, id_campania_eo long")),
        RESERVED: first.appended(RESERVED, spark.createDataFrame([], "id_campania_eo long")),
        "rechazos": first.appended("rechazos", spark.createDataFrame([], "archivo string, fila long, reason string"))})


def _used_ids(now: Version) -> DataFrame:
    return now["campania_eos"].select("id_campania_eo").unionByName(now[RESERVED])


def _merged_contacts(now: Version, records: DataFrame, buckets: int) -> dict[str, dict[str, str]]:
    """The contacts with ``records`` in place of those from files uploaded before."""
    if now.folders.get(ORIGINS):
        before = now[ORIGINS].select("id_empresario", F.struct(*cl.FILE_ORDER).alias("__before"))
        records = records.join(before, "id_empresario", "left").filter(
            F.col("__before").isNull() | (F.struct(*cl.FILE_ORDER) >= F.col("__before"))).drop("__before")
    return {"empresarios": now.upserted("empresarios", records.select(*cl.CONTACT_COLUMNS), ["id_empresario"], buckets),
            ORIGINS: now.upserted(ORIGINS, records.select("id_empresario", *cl.FILE_ORDER), ["id_empresario"], buckets)}


def _new_countries(now: Version, lines: DataFrame, paises: DataFrame) -> DataFrame:
    stored = now["campanias_paises"]
    return cl.campaign_countries(lines, paises, stored).join(stored, ["id_pais", "id_campania"], "left_anti")


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = new_work_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def load_new_files(spark: SparkSession, root: str, lines: DataFrame, paises: DataFrame, centros: DataFrame, buckets: int = 64) -> Version:
    """Loads the files of ``lines`` that no earlier run has loaded; returns the tables after it.

    A file is known by its name alone. One rejected for its discounts is remembered too.
    Without new files there is no new version.
    """
    while True:
        now = newest_version(spark, root)
        new = lines.join(now[LEDGER].select("archivo"), "archivo", "left_anti")
        if new.isEmpty():
            return now
        enrolments = cl.new_enrolments(new, _used_ids(now))
        records = _stored(spark, cl.winning_records(new, paises, centros, cl.FILE_ORDER), "contact-records")
        changes = _merged_contacts(now, records, buckets) | {
            "campania_eos": now.appended("campania_eos", enrolments.select("id_campania_eo", "id_empresario", "id_campania")),
            ENROLLED: now.appended(ENROLLED, enrolments.select(*_ENROLLED)),
            "detalle_contactos": now.appended("detalle_contactos", cl.new_details(new, enrolments)),
            "campanias_paises": now.appended("campanias_paises", _new_countries(now, new, paises)),
            "rechazos": now.appended("rechazos", cl.load_rejects(new)),
            LEDGER: now.appended(LEDGER, cl.file_verdicts(new))}
        try:
            return now.publish(changes)
        except VersionTaken:  # another load was faster: load again on top of it
            continue


def reserve_ids(spark: SparkSession, root: str, count: int) -> int:
    """Sets ``count`` enrolment ids aside, so that no other load uses them; returns the first."""
    while True:
        now = newest_version(spark, root)
        last = _used_ids(now).agg(F.max("id_campania_eo")).first()[0] or 0
        try:
            now.publish({RESERVED: now.part(RESERVED, spark.createDataFrame([(last + count,)], "id_campania_eo long").coalesce(1))})
            return last + 1
        except VersionTaken:
            continue


def load_alongside(spark: SparkSession, root: str, lines: DataFrame, paises: DataFrame, centros: DataFrame, buckets: int = 64) -> Version:
    """As ``load_new_files``, for several loads at the same time.

    Ids have gaps if a load stops or leaves lines to another load that was given the same files.
    """
    while True:
        start = newest_version(spark, root)
        new = lines.join(start[LEDGER].select("archivo"), "archivo", "left_anti")
        verdicts = _stored(spark, cl.file_verdicts(new), "file-verdicts")
        if verdicts.isEmpty():
            return start
        kept = cl.kept_lines(new).select("subido_en", "archivo", "fila", "id_empresario", "id_campania")
        enrolments = number_rows(kept, cl.LINE_ORDER, "id_campania_eo", start=reserve_ids(spark, root, kept.count()))
        records = _stored(spark, cl.winning_records(new, paises, centros, cl.FILE_ORDER), "contact-records")
        parts = {
            "campania_eos": start.part("campania_eos", enrolments.select("id_campania_eo", "id_empresario", "id_campania")),
            ENROLLED: start.part(ENROLLED, enrolments.select(*_ENROLLED)),
            "detalle_contactos": start.part("detalle_contactos", cl.new_details(new, enrolments)),
            "rechazos": start.part("rechazos", cl.load_rejects(new)),
            LEDGER: start.part(LEDGER, verdicts)}
        while True:
            now = newest_version(spark, root)
            if not now[LEDGER].join(verdicts, "archivo", "left_semi").isEmpty():
                break  # another load had some of these files: start again with the rest
            changes = {name: now.folders[name] | part for name, part in parts.items()} | _merged_contacts(now, records, buckets)
            changes["campanias_paises"] = now.appended("campanias_paises", _new_countries(now, new, paises))
            try:
                return now.publish(changes)
            except VersionTaken:
                continue


def load_together(spark: SparkSession, root: str, loads: Sequence[DataFrame], paises: DataFrame, centros: DataFrame, buckets: int = 64) -> Version:
    """Runs a load for each of ``loads`` at the same time; returns the tables after all.

    If one fails, the others still end and keep their rows; then its error is raised.
    """
    with ThreadPoolExecutor(len(loads)) as pool:
        running = [pool.submit(inheritable_thread_target(load_alongside), spark, root, lines, paises, centros, buckets) for lines in loads]
    for load in running:
        load.result()
    return newest_version(spark, root)


def undo_file(spark: SparkSession, root: str, archivo: str, lines: DataFrame, paises: DataFrame, centros: DataFrame, buckets: int = 64) -> Version:
    """The tables as if the file had never been loaded; ``lines`` holds those of all loaded files.

    Its contacts get back the record of the last other file that holds them or the one from
    before all loads, or they go. Other enrolments keep their ids. A file that isn't in the
    ledger changes nothing. The file may be loaded again later.
    """
    while True:
        now, first = newest_version(spark, root), version(spark, root, 1)
        mine = F.col("archivo").eqNullSafe(F.lit(archivo))
        if now[LEDGER].filter(mine).isEmpty():
            return now
        others = lines.join(now[LEDGER].filter(~mine).select("archivo"), "archivo", "left_semi")
        touched = _stored(spark, now[ENROLLED].filter(mine).select("id_empresario").distinct(), "touched-contacts")
        records = _stored(spark, cl.winning_records(
            cl.accepted_lines(others).join(touched, "id_empresario", "left_semi"), paises, centros, cl.FILE_ORDER), "contact-records")
        before = _stored(spark, first["empresarios"].join(touched, "id_empresario", "left_semi").join(records, "id_empresario", "left_anti"), "contact-records")
        restored = records.select(*cl.CONTACT_COLUMNS).unionByName(before.select(*cl.CONTACT_COLUMNS))
        ids = now[ENROLLED].filter(mine).select("id_campania_eo")
        changes = {
            "empresarios": now.upserted("empresarios", restored, ["id_empresario"], buckets, gone=touched),
            ORIGINS: now.upserted(ORIGINS, records.select("id_empresario", *cl.FILE_ORDER), ["id_empresario"], buckets, gone=touched),
            "campanias_paises": now.part("campanias_paises", cl.campaign_countries(others, paises, first["campanias_paises"]))}
        for name in ("campania_eos", "detalle_contactos"):
            changes[name] = now.part(name, now[name].join(ids, "id_campania_eo", "left_anti").select(*now[name].columns))
        for name in (ENROLLED, "rechazos", LEDGER):
            changes[name] = now.part(name, now[name].filter(~mine))
        try:
            return now.publish(changes)
        except VersionTaken:
            continue
