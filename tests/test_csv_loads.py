"""Loads from the bytes of CSV files, on small files made up for these tests."""

from datetime import datetime

from contactflow.plans import csv_loads as cv
from contactflow.plans import events as ev
from contactflow.session import written

HEAD = "id_empresario,mail,nombre,telefono,celular,pais,descuento,fecha_alta,sexo,centro_alta"
FILES = [
    # the byte-order mark, line ends, quotes and repeated key are on purpose; "d,4" has one field too many
    (2, f'﻿{HEAD},nota,"a,b"\r\nk1,m1,"N, ""x""",,,Chile,5.0,,,,"l1\r\nl2",NA\r\nk1,m2,N2\r\nd,4,,,,,x,,,,,,\r\n,m3,N3\r\n'),
    (1, f"{HEAD}\nk1,old,O,,,,,,,\nk2,m,P,,,,,,,\n"),
    (3, f"{HEAD},nota\nk3,m,P,,,,1.5,,,,z\n"),
    (4, ""),
    (5, None),
]


def _files(spark):
    rows = [(i, 70 + i, datetime(2024, 1, 1), None if text is None else text.encode()) for i, text in FILES]
    return spark.createDataFrame(rows, "id_archivo long, id_campania long, subido_en timestamp_ntz, contenido binary")


def test_campaign_files_from_bytes_to_tables(spark):
    paises = spark.createDataFrame([(9, "Chile")], "id_pais long, nombre string")
    centros = spark.createDataFrame([], "id_centro long, id_pais long, nombre_centro string")
    empresarios = spark.createDataFrame([], "id_empresario string, nombre string, mail string, telefono string, celular string, "
                                        "id_pais long, descuento long, fecha_alta timestamp_ntz, sexo string, id_centro_alta long")
    eos = spark.createDataFrame([(10, "k0", 1)], "id_campania_eo long, id_empresario string, id_campania long")
    pairs = spark.createDataFrame([], "id_pais long, id_campania long")
    load = cv.load_campaign_records(written(cv.campaign_records(_files(spark)), "records"), paises, centros, empresarios, eos, pairs)

    assert {(r.id_empresario, r.nombre, r.mail, r.id_pais, r.descuento) for r in load.contacts.collect()} == {
        ("k1", 'N "x"', "m1", 9, 5), ("k2", "P", "m", None, None)}
    assert sorted(map(tuple, load.enrolments.collect())) == [(11, "k1", 71), (12, "k2", 71), (13, "k1", 72), (14, "k1", 72)]
    expected = [(name, value, new) for new in (13, 14) for name, value in
                (("nota", "l1\r\nl2"), ("a,b", None), ("nota", None), ("a,b", None))]
    assert sorted(map(tuple, load.details.collect()), key=repr) == sorted(expected, key=repr)
    assert list(map(tuple, load.countries.collect())) == [(9, 72)]
    assert sorted(map(tuple, load.rejects.collect())) == [(2, 3, "too_many_fields"), (2, 4, "no_key"), (3, 1, "bad_discount")]


def test_email_corrections_from_bytes(spark):
    rows = [(2, datetime(2024, 1, 1), b"correo,x,id_usuario\na@b,\"1\n2\",1\nA'b ,,2.0\nno,,1,\nnan,,1\nq,,x\nnew,,9\n"),
            (1, datetime(2024, 1, 2), b"\xef\xbb\xbfid_usuario,correo\r\n2,last\r\n")]
    files = spark.createDataFrame(rows, "id_archivo long, subido_en timestamp_ntz, contenido binary")
    users = spark.createDataFrame([(1, None), (2, "b"), (3, "c")], "id_usuario long, correo string")
    new, rejects = cv.sync_email_records(users, cv.correction_records(files))
    assert sorted(map(tuple, new.collect())) == [(1, "a@b"), (2, "last"), (3, "c")]
    assert sorted((r.id_archivo, r.fila, r.reason) for r in rejects.collect()) == [
        (2, 3, "too_many_fields"), (2, 4, "null_value"), (2, 5, "bad_key")]


def test_disagreement_of_call_log_and_events(spark):
    day = datetime(2024, 1, 1)
    calls = spark.createDataFrame([(1, 7, day), (2, 7, None), (3, None, day), (5, 7, day)], "id_llamada long, id_usuario long, fin timestamp_ntz")
    events = spark.createDataFrame([
        (1, 1, day, ev.FINISHED, 7), (2, 2, None, "x", 7), (3, 2, day, ev.FINISHED, 8), (4, 3, None, None, 8),
        (5, 4, day, ev.FINISHED, 7), (6, None, day, "x", 7)], "event_id long, id_llamada long, ts timestamp_ntz, evento string, agente long")
    assert sorted(map(tuple, ev.call_event_discrepancies(calls, events).collect())) == [
        (2, "otro_agente", 3), (2, "sin_cierre", 3), (3, "cierre_sin_evento", 4), (4, "sin_registro", 5)]
