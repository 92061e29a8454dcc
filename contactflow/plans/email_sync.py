"""Applying email-correction files to the users table.

Corrections apply in (file, line) order. A correction whose user id is not
a clean whole number is rejected as ``bad_key``; one with a valid id but no
address is rejected as ``null_value``. Of the rest, the last one per user
sets that user's address exactly as written. Unknown users are never
inserted, and no other column changes. Running the sync twice gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions.cleaning import is_user_id, parse_user_id, strip_space
from contactflow.operators.dedup import dedup_by_key
from contactflow.operators.mutations import split_rejects, update_by_key


def _split(corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = corrections.withColumn("__id", parse_user_id("id_usuario"))
    rules = [("bad_key", ~is_user_id("id_usuario")),
             ("null_value", F.col("correo").isNull() | (F.col("correo") == ""))]
    return split_rejects(parsed, rules)


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The winning correction per user id: ``id_usuario`` (bigint), ``correo``, ``archivo``, ``fila``."""
    good, _ = _split(corrections)
    good = good.filter(F.col("__id").isNotNull())  # a valid id beyond bigint belongs to no user
    last = dedup_by_key(good.select(F.col("__id").alias("uid"), "correo", "archivo", "fila"),
                        ["uid"], [F.struct("archivo", "fila")], keep="last")
    return last.withColumnRenamed("uid", "id_usuario")


def sync_emails(usuarios: DataFrame, corrections: DataFrame) -> DataFrame:
    """The whole users table after applying the corrections."""
    return update_by_key(usuarios, latest_corrections(corrections).select("id_usuario", "correo"),
                         "id_usuario", ["correo"])


def sync_email_rejects(corrections: DataFrame) -> DataFrame:
    """Corrections that cannot be applied, with reason ``bad_key`` or ``null_value``."""
    _, rejected = _split(corrections)
    return rejected.select("archivo", "fila", "reason")


def user_email_changes(usuarios: DataFrame, corrections: DataFrame) -> DataFrame:
    """Users whose address a sync changes: old and new address and the winning line."""
    last = latest_corrections(corrections)
    j = usuarios.select("id_usuario", F.col("correo").alias("antes")).join(
        last.withColumnRenamed("correo", "despues"), "id_usuario", "inner")
    return j.filter(~F.col("antes").eqNullSafe(F.col("despues"))).select(
        "id_usuario", "antes", "despues", "archivo", "fila")


def shared_user_emails(usuarios: DataFrame) -> DataFrame:
    """Addresses (trimmed, lower case) held by two or more users, with their ids."""
    norm = F.lower(strip_space("correo"))
    g = (usuarios.select(norm.alias("correo"), "id_usuario").filter(
        F.col("correo").isNotNull() & (F.col("correo") != ""))
         .groupBy("correo").agg(F.array_sort(F.collect_set("id_usuario")).alias("usuarios")))
    return g.withColumn("n", F.size("usuarios").cast("bigint")).filter(F.col("n") >= 2)
