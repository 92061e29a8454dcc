"""Hand-worked cases: a campaign file read from CSV and loaded, an email sync, a flag reset."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from contactflow.plans import campaign_load as cl
from contactflow.plans import email_sync as es
from contactflow.plans.call_log import reset_call_flags
from contactflow.sources.csv import read_csv

# Made-up campaign file for the test.
CAMPAIGN_FILE = """id_empresario,nombre,mail,telefono,celular,pais,descuento,fecha_alta,sexo,centro_alta,nivel,puntos
E1,"Ruiz, Ana",ana@example.com,0155501,5550101,México,20,2024-07-01,Femenino,Centro,Oro,120
E2,Luis Paz,,,5550102,Perú,,no-date,M,Centro,Plata,
E1,Ana Bis,bis@example.com,0155502,5550103,Chile,25,2024-07-02,Femenino,Centro,Oro,130
E3,,eva@example.com,NA,5550104,Narnia,30.0,2024-07-03,,Centro,,7
"""
HEADER = CAMPAIGN_FILE.splitlines()[0].split(",")
CONTACT_SCHEMA = ("id_empresario string, nombre string, mail string, telefono string, celular string, "
                  "id_pais bigint, descuento bigint, fecha_alta timestamp_ntz, sexo string, id_centro_alta bigint")


def _tables(spark):
    paises = spark.createDataFrame([(1, "México"), (2, "Perú"), (3, "Chile")], "id_pais bigint, nombre string")
    centros = spark.createDataFrame([(10, 1, "Centro"), (20, 2, "Centro")],
                                    "id_centro bigint, id_pais bigint, nombre_centro string")
    old = dt.datetime(2020, 1, 1)
    empresarios = spark.createDataFrame(
        [("E2", "Old Two", "two@example.com", "1", "2", 3, 5, old, "Masculino", 10),
         ("E9", "Old Nine", "nine@example.com", "3", "4", 1, 7, old, "Femenino", 10)], CONTACT_SCHEMA)
    eos = spark.createDataFrame([(100, "E9", 67)], "id_campania_eo bigint, id_empresario string, id_campania bigint")
    cp = spark.createDataFrame([(1, 68)], "id_pais bigint, id_campania bigint")
    return paises, centros, empresarios, eos, cp


def _lines(spark, workdir):
    path = f"{workdir}/carga_Inscritos_Julio_2024.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeff" + CAMPAIGN_FILE)
    lines = read_csv(spark, path, HEADER).lines
    return (lines.withColumn("archivo", F.lit("julio.csv")).withColumn("id_campania", F.lit(68).cast("bigint"))
            .withColumn("subido_en", F.lit(dt.datetime(2024, 7, 5)).cast("timestamp_ntz")).drop("source_file"))


def test_campaign_load_from_csv(spark, workdir):
    paises, centros, empresarios, eos, cp = _tables(spark)
    lines = _lines(spark, workdir)
    assert cl.attribute_columns(lines) == ("nivel", "puntos")
    res = cl.load_campaign(lines, paises, centros, empresarios, eos, cp)
    contacts = {r.id_empresario: tuple(r)[1:] for r in res.contacts.collect()}
    assert contacts["E9"] == ("Old Nine", "nine@example.com", "3", "4", 1, 7, dt.datetime(2020, 1, 1), "Femenino", 10)
    assert contacts["E1"] == ("Ruiz Ana", "ana@example.com", "0155501", "5550101", 1, 20,
                              dt.datetime(2024, 7, 1), "Femenino", 10)
    assert contacts["E2"] == ("Luis Paz", "", "", "5550102", 2, None, None, "Default", 20)
    assert contacts["E3"] == ("", "eva@example.com", "", "5550104", None, 30, dt.datetime(2024, 7, 3), "Default", None)
    assert len(contacts) == 4
    assert sorted(tuple(r) for r in res.enrolments.collect()) == [
        (101, "E1", 68), (102, "E2", 68), (103, "E1", 68), (104, "E3", 68)]
    details = [tuple(r) for r in res.details.collect()]
    assert len(details) == 12
    per_id = Counter(d[2] for d in details)
    assert per_id == {101: 4, 103: 4, 102: 2, 104: 2}
    assert sum(1 for d in details if d[1] is None) == 2
    assert sorted(tuple(r) for r in res.countries.collect()) == [(1, 68), (2, 68), (3, 68)]
    assert res.rejects.count() == 0

    first = cl.load_campaign(lines, paises, centros, empresarios, eos, cp, duplicates="first")
    assert first.enrolments.count() == 3 and first.details.count() == 6


def test_bad_discount_rejects_the_whole_file(spark, workdir):
    paises, centros, empresarios, eos, cp = _tables(spark)
    lines = _lines(spark, workdir)
    bad = lines.withColumn("descuento", F.when(F.col("fila") == 4, F.lit("10.5")).otherwise(F.col("descuento")))
    bad = bad.unionByName(lines.withColumn("archivo", F.lit("otro.csv")).withColumn(
        "id_empresario", F.when(F.col("fila") == 2, F.lit("")).otherwise(F.col("id_empresario"))))
    res = cl.load_campaign(bad, paises, centros, empresarios, eos, cp)
    rejects = sorted(tuple(r) for r in res.rejects.collect())
    assert rejects == [("julio.csv", i, "bad_discount") for i in range(1, 5)] + [("otro.csv", 2, "no_key")]
    assert sorted(r.id_campania_eo for r in res.enrolments.collect()) == [101, 102, 103]


def test_enrolment_ids_start_at_one_on_an_empty_table(spark, workdir):
    lines = _lines(spark, workdir)
    empty = spark.createDataFrame([], "id_campania_eo bigint, id_empresario string, id_campania bigint")
    assert sorted(r.id_campania_eo for r in cl.new_enrolments(lines, empty).collect()) == [1, 2, 3, 4]


def test_email_sync_cases(spark):
    users = spark.createDataFrame(
        [(1, "a@example.com", "A", "agente", dt.datetime(2024, 1, 1)),
         (2, "b@example.com", "B", "agente", dt.datetime(2024, 1, 1)),
         (3, "c@example.com", "C", "admin", dt.datetime(2024, 1, 1))],
        "id_usuario bigint, correo string, nombre string, rol string, alta timestamp_ntz")
    # Made-up correction lines.
    corr = spark.createDataFrame(
        [("1", "first@example.com", "f.csv", 1), ("1", "last@example.com", "f.csv", 2),
         ("2", "o'neil@example.com", "f.csv", 3), ("3", None, "f.csv", 4), ("4", "new@example.com", "f.csv", 5),
         ("x", "bad@example.com", "f.csv", 6), (" 2.0 ", "", "f.csv", 7), ("1e3", "z@example.com", "f.csv", 8)],
        "id_usuario string, correo string, archivo string, fila bigint")
    out = {r.id_usuario: r.correo for r in es.sync_emails(users, corr).collect()}
    assert out == {1: "last@example.com", 2: "o'neil@example.com", 3: "c@example.com"}
    again = {r.id_usuario: r.correo for r in es.sync_emails(es.sync_emails(users, corr), corr).collect()}
    assert again == out
    rejects = sorted(tuple(r) for r in es.sync_email_rejects(corr).collect())
    assert rejects == [("f.csv", 4, "null_value"), ("f.csv", 6, "bad_key"), ("f.csv", 7, "null_value"),
                       ("f.csv", 8, "bad_key")]


def test_flag_reset(spark):
    calls = spark.createDataFrame([(1, True, "x"), (2, False, None), (3, None, "y")],
                                  "id_llamada bigint, en_llamada boolean, resultado string")
    once = reset_call_flags(calls)
    assert sorted(tuple(r) for r in once.collect()) == [(1, False, "x"), (2, False, None), (3, False, "y")]
    assert sorted(tuple(r) for r in reset_call_flags(once).collect()) == sorted(tuple(r) for r in once.collect())
