"""Balanced call lists: who still has to be called, dealt out to the agents.

A case is a contact in a campaign, however often enrolled. It is open until a call was
answered, if the contact can be called at all. Open cases get one dense number over the
whole table, fewest attempts first, and are dealt like cards: agent number ``n % agents``
gets case ``n``. So lists differ by one case at most, and each begins with the
contacts that were tried least.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.operators.ids import number_rows

ANSWERED, AGENT = "contestada", "agente"


def open_cases(campania_eos: DataFrame, empresarios: DataFrame, calls: DataFrame) -> DataFrame:
    """Contacts that a campaign hasn't reached yet: lowest enrolment id and number of attempts."""
    tried = calls.groupBy("id_campania_eo").agg(F.count(F.lit(1)).alias("llamadas"), F.bool_or(F.col("resultado") == ANSWERED).alias("contestada"))
    reachable = empresarios.filter("telefono <> '' or celular <> ''").select("id_empresario")
    return (campania_eos.select("id_campania", "id_empresario", "id_campania_eo").join(tried, "id_campania_eo", "left")
            .groupBy("id_campania", "id_empresario")
            .agg(F.min("id_campania_eo").alias("id_campania_eo"), F.coalesce(F.sum("llamadas"), F.lit(0)).alias("intentos"),
                 F.coalesce(F.bool_or("contestada"), F.lit(False)).alias("contestada"))
            .filter("not contestada").drop("contestada").join(reachable, "id_empresario", "left_semi")
            .select("id_campania", "id_empresario", "id_campania_eo", "intentos"))


def agent_call_lists(campania_eos: DataFrame, empresarios: DataFrame, calls: DataFrame, usuarios: DataFrame) -> DataFrame:
    """Each open case with its agent and its place in that agent's list. Without agents there are no rows."""
    agents = usuarios.filter(F.col("rol") == AGENT).select("id_usuario")
    many = agents.select(F.nullif(F.count(F.lit(1)), F.lit(0))).scalar()
    cases = number_rows(open_cases(campania_eos, empresarios, calls), ["intentos", "id_campania", "id_empresario"], "n", start=0)
    return (cases.withColumns({"agente": F.col("n") % many, "orden": F.floor(F.col("n") / many) + 1})
            .join(number_rows(agents, ["id_usuario"], "agente", start=0), "agente")
            .select("id_campania", "id_empresario", "id_campania_eo", "intentos", "id_usuario", "orden"))
