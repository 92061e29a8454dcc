"""Maintenance and reports over the call log (``registro_llamadas``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.operators.mutations import update_all
from contactflow.operators.scan import prefix_scan

ANSWERED = "contestada"


def whole_seconds(end: str, start: str):
    """``end - start`` in whole seconds, truncated towards zero."""
    return F.expr(f"CAST(timestampdiff(SECOND, {start}, {end}) AS BIGINT)")


def reset_call_flags(calls: DataFrame) -> DataFrame:
    """Every call with the in-call flag set to false, whatever it was."""
    return update_all(calls, {"en_llamada": False})


def calls_per_agent_day(calls: DataFrame) -> DataFrame:
    """Calls, answered calls and talk seconds per agent and day."""
    return calls.groupBy("id_usuario", F.to_date("inicio").alias("dia")).agg(
        F.count(F.lit(1)).alias("llamadas"),
        F.count(F.when(F.col("resultado") == ANSWERED, 1)).alias("contestadas"),
        F.coalesce(F.sum(whole_seconds("fin", "inicio")), F.lit(0)).cast("bigint").alias("segundos"))


def stuck_calls(calls: DataFrame, hours: float = 2.0) -> DataFrame:
    """Calls still flagged in progress more than ``hours`` before the latest start."""
    top = calls.select(F.max("inicio")).scalar()
    horas = F.expr("timestampdiff(MICROSECOND, inicio, __t)") / 3_600_000_000
    return (calls.filter(F.col("en_llamada")).withColumn("__t", top)
            .withColumn("horas", horas.cast("double")).filter(F.col("horas") > hours)
            .select("id_llamada", "id_usuario", "inicio", "horas"))


def call_attempts_per_enrolment(calls: DataFrame) -> DataFrame:
    """Attempts, first and last attempt and whether any call was answered, per enrolment."""
    return calls.filter(F.col("id_campania_eo").isNotNull()).groupBy("id_campania_eo").agg(
        F.count(F.lit(1)).alias("intentos"), F.min("inicio").alias("primera"),
        F.max("inicio").alias("ultima"),
        F.coalesce(F.bool_or(F.col("resultado") == ANSWERED), F.lit(False)).alias("contestada"))


def campaign_call_funnel(campania_eos: DataFrame, calls: DataFrame) -> DataFrame:
    """Per campaign: enrolments, enrolments called and enrolments reached."""
    per_eo = calls.filter(F.col("id_campania_eo").isNotNull()).groupBy("id_campania_eo").agg(
        F.coalesce(F.bool_or(F.col("resultado") == ANSWERED), F.lit(False)).alias("__ans"))
    j = campania_eos.select("id_campania_eo", "id_campania").join(per_eo, "id_campania_eo", "left")
    return j.groupBy("id_campania").agg(
        F.count(F.lit(1)).alias("inscripciones"),
        F.count(F.col("__ans")).alias("llamadas"),
        F.count(F.when(F.col("__ans"), 1)).alias("contestadas"))


def answer_rate_by_hour(calls: DataFrame) -> DataFrame:
    """Answer rate by ISO weekday (1 = Monday) and hour of the start."""
    g = (calls.filter(F.col("resultado").isNotNull())
         .groupBy((F.weekday("inicio") + 1).cast("int").alias("dia_semana"),
                  F.hour("inicio").cast("int").alias("hora"))
         .agg(F.count(F.lit(1)).alias("llamadas"),
              F.count(F.when(F.col("resultado") == ANSWERED, 1)).alias("contestadas")))
    return g.withColumn("tasa", (F.col("contestadas") / F.col("llamadas")).cast("double"))


def agent_sessions(calls: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Working sessions per agent: a call starts a new session when it begins more
    than ``gap_minutes`` after the latest end among the agent's earlier calls."""
    c = (calls.filter(F.col("id_usuario").isNotNull())
         .select("id_usuario", "id_llamada", "inicio", F.coalesce("fin", "inicio").alias("__end")))
    order = ["inicio", "id_llamada"]
    with_prev = prefix_scan(c, ["id_usuario"], order, "__end", "__prev_end", how="max")
    starts = with_prev.withColumn(
        "__start", (F.col("__prev_end").isNull()
                    | (F.col("inicio") > F.col("__prev_end") + F.expr(f"INTERVAL {gap_minutes} MINUTES")))
        .cast("int"))
    numbered = prefix_scan(starts, ["id_usuario"], order, "__start", "__session", how="sum", inclusive=True)
    return numbered.groupBy("id_usuario", "__session").agg(
        F.min("inicio").alias("inicio_sesion"), F.max("__end").alias("fin_sesion"),
        F.count(F.lit(1)).alias("llamadas")).drop("__session")


def agent_max_concurrency(calls: DataFrame) -> DataFrame:
    """Largest number of an agent's calls open at one instant ([inicio, fin) intervals).

    A sweep over start (+1) and end (-1) points: ends sort before starts at
    the same instant, so touching intervals do not overlap.
    """
    c = calls.filter(F.col("id_usuario").isNotNull() & F.col("fin").isNotNull())
    n_calls = c.groupBy("id_usuario").agg(F.count(F.lit(1)).alias("llamadas"))
    real = c.filter(F.col("fin") > F.col("inicio"))
    points = real.select("id_usuario", F.col("inicio").alias("t"), F.lit(1).alias("d"), "id_llamada").unionByName(
        real.select("id_usuario", F.col("fin").alias("t"), F.lit(-1).alias("d"), "id_llamada"))
    swept = prefix_scan(points, ["id_usuario"], ["t", "d", "id_llamada"], "d", "__open", how="sum",
                        inclusive=True)
    peak = swept.groupBy("id_usuario").agg(F.max("__open").alias("max_simultaneas"))
    return n_calls.join(peak, "id_usuario", "left").select(
        "id_usuario", F.coalesce(F.col("max_simultaneas"), F.lit(0)).cast("bigint").alias("max_simultaneas"),
        "llamadas")


def top_agents_per_month(calls: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` agents with most answered calls in each month."""
    counts = (calls.filter(F.col("id_usuario").isNotNull() & (F.col("resultado") == ANSWERED))
              .groupBy(F.trunc(F.to_date("inicio"), "month").alias("mes"), "id_usuario")
              .agg(F.count(F.lit(1)).alias("contestadas")))
    w = Window.partitionBy("mes").orderBy(F.desc("contestadas"), F.asc("id_usuario"))
    return (counts.withColumn("rango", F.row_number().over(w)).filter(F.col("rango") <= top)
            .select("mes", F.col("rango").cast("int"), "id_usuario", "contestadas"))


def late_call_rows(calls: DataFrame, hours: int = 1) -> DataFrame:
    """Calls whose start lies more than ``hours`` before the latest start of the
    calls with a smaller id (rows written late)."""
    scanned = prefix_scan(calls.select("id_llamada", "inicio"), [], ["id_llamada"], "inicio", "__m", how="max")
    late = scanned.filter(F.col("inicio") < F.col("__m") - F.expr(f"INTERVAL {hours} HOURS"))
    return late.select("id_llamada", "inicio",
                       F.expr("CAST(timestampdiff(SECOND, inicio, __m) AS BIGINT)").alias("retraso"))


def orphan_calls(calls: DataFrame, campania_eos: DataFrame, usuarios: DataFrame) -> DataFrame:
    """Calls with no enrolment, an unknown enrolment or an unknown agent (one row per reason).

    Unknown ids are found among the distinct ids first, so the busiest agent's
    calls are never shuffled to one task just to be compared with the users.
    """
    no_eo = calls.filter(F.col("id_campania_eo").isNull()).select(
        "id_llamada", F.lit("sin_inscripcion").alias("motivo"))
    eo_ids = calls.select("id_campania_eo").filter(F.col("id_campania_eo").isNotNull()).distinct()
    unknown_eo_ids = eo_ids.join(campania_eos.select("id_campania_eo"), "id_campania_eo", "left_anti")
    unknown_eo = (calls.join(unknown_eo_ids, "id_campania_eo", "left_semi")
                  .select("id_llamada", F.lit("inscripcion_desconocida").alias("motivo")))
    agent_ids = calls.select("id_usuario").filter(F.col("id_usuario").isNotNull()).distinct()
    unknown_agent_ids = agent_ids.join(usuarios.select("id_usuario"), "id_usuario", "left_anti")
    unknown_agent = (calls.join(unknown_agent_ids, "id_usuario", "left_semi")
                     .select("id_llamada", F.lit("agente_desconocido").alias("motivo")))
    return no_eo.unionByName(unknown_eo).unionByName(unknown_agent)


def answer_rate_by_country(calls: DataFrame, campania_eos: DataFrame, empresarios: DataFrame,
                           paises: DataFrame) -> DataFrame:
    """Calls and answer rate by the called contact's country (null when any link is missing).

    Calls are first counted per enrolment, so the joins to enrolments and
    contacts see one row per enrolment, not one per call.
    """
    per_eo = calls.groupBy("id_campania_eo").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("resultado") == ANSWERED, 1)).alias("a"))
    eo = campania_eos.select("id_campania_eo", "id_empresario")
    ct = empresarios.select("id_empresario", "id_pais")
    j = per_eo.join(eo, "id_campania_eo", "left").join(ct, "id_empresario", "left")
    g = j.groupBy("id_pais").agg(F.sum("n").cast("bigint").alias("llamadas"),
                                 F.sum("a").cast("bigint").alias("contestadas"))
    names = (paises.select("id_pais", "nombre"))
    return g.join(names, "id_pais", "left").select(
        "id_pais", "nombre", "llamadas", "contestadas",
        (F.col("contestadas") / F.col("llamadas")).cast("double").alias("tasa"))


def call_history(calls: DataFrame, usuarios: DataFrame, campania_eos: DataFrame, empresarios: DataFrame,
                 paises: DataFrame, centros: DataFrame) -> DataFrame:
    """Every call with its month, length, agent, campaign, contact, country and centre.

    What a lookup doesn't find is null; no call is lost. Contacts get their country
    and centre before they meet the calls, which are joined twice only.
    """
    contacts = (empresarios.select("id_empresario", "id_pais", F.col("id_centro_alta").alias("id_centro"))
                .join(paises.select("id_pais", F.col("nombre").alias("pais")), "id_pais", "left")
                .join(centros.select("id_centro", F.col("nombre_centro").alias("centro")), "id_centro", "left"))
    enrolled = campania_eos.select("id_campania_eo", "id_campania", "id_empresario").join(
        contacts, "id_empresario", "left")
    return (calls.join(usuarios.select("id_usuario", F.col("nombre").alias("agente")), "id_usuario", "left")
            .join(enrolled, "id_campania_eo", "left")
            .select("id_llamada", "inicio", F.trunc("inicio", "month").alias("mes"),
                    whole_seconds("fin", "inicio").alias("segundos"), "resultado", "agente",
                    "id_campania", "id_empresario", "pais", "centro"))


def call_contact_as_of(registro_llamadas: DataFrame, campania_eos: DataFrame, history: DataFrame) -> DataFrame:
    """Every call with the version of its contact in ``history`` that was valid when it began.

    Calls without an enrolment, or before the contact's first version, keep null values. A
    contact's versions are few (one for each file at most), so joining on the contact and then
    comparing times costs little more than the join itself.
    """
    calls = registro_llamadas.select("id_llamada", "inicio", "resultado", "id_campania_eo").join(
        campania_eos.select("id_campania_eo", "id_empresario"), "id_campania_eo", "left")
    values = [c for c in history.columns if c not in ("id_empresario", "valido_desde", "valido_hasta")]
    versions = history.withColumnRenamed("id_empresario", "__key")
    valid = ((F.col("id_empresario") == F.col("__key")) & (F.col("valido_desde").isNull() | (F.col("valido_desde") <= F.col("inicio")))
             & (F.col("valido_hasta").isNull() | (F.col("valido_hasta") > F.col("inicio"))))
    return calls.join(versions, valid, "left").select("id_llamada", "inicio", "resultado", "id_empresario", *values)
