"""Hand-made rows for rules that the sample tables hardly touch."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contactflow import jobs
from contactflow.functions.cleaning import is_user_id, is_whole_number, parse_timestamp, parse_user_id, to_nullable_long
from contactflow.plans import events as ev
from contactflow.plans.email_sync import sync_email_rejects, sync_emails


def test_numbers_end_where_the_text_ends(spark):
    texts = ["30", "30.0", "30\n", "12345678901234567890", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        to_nullable_long("t"), is_whole_number("t"), is_user_id("t"), parse_user_id("t")).collect()
    assert [tuple(r) for r in rows] == [
        (30, True, True, 30), (30, True, True, 30), (None, False, False, None), (None, False, True, None),
        (None, False, False, None), (None, False, False, None)]


def test_a_valid_id_of_nobody_is_no_bad_key(spark):
    users = spark.createDataFrame([(1, "a@x")], "id_usuario long, correo string")
    fixes = spark.createDataFrame([("12345678901234567890", "b@x", "f", 1), ("1\n", "c@x", "f", 2)],
                                  "id_usuario string, correo string, archivo string, fila long")
    assert [tuple(r) for r in sync_email_rejects(fixes).collect()] == [("f", 2, "bad_key")]
    assert [tuple(r) for r in sync_emails(users, fixes).collect()] == [(1, "a@x")]


def test_dates_do_not_depend_on_the_session_zone(spark):
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2024-03-10 02:30:00", "3/10/2024", "2024-02-30", "2024-03-10\n", "2024-3-10", ""]
        got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10), None, None, None, None]


def test_an_event_without_a_name_leaves_the_call_open(spark):
    import hashlib
    import hmac

    body = b'{"id_llamada": 7, "ts": "2024-01-01T00:00:00"}'
    sign = hmac.new(b"made up for the test", body, hashlib.sha256).hexdigest()
    events = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), bytearray(body), sign)],
                                   "event_id long, recibido timestamp_ntz, body binary, signature string")
    calls = spark.createDataFrame([(7, False), (8, None)], "id_llamada long, en_llamada boolean")
    got = ev.apply_call_events(calls, events, b"made up for the test")
    assert sorted(map(tuple, got.collect())) == [(7, True), (8, None)]


def test_approximate_contacts_stay_within_three_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    approx = {(r.id_campania, r.mes): r.contactos for r in jobs.approx_contacts_called(spark, folder).collect()}
    calls, enrolments = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("registro_llamadas", "campania_eos"))
    exact = (calls.join(enrolments, "id_campania_eo").groupBy("id_campania", F.trunc(F.to_date("inicio"), "month").alias("mes"))
             .agg(F.count_distinct("id_empresario").alias("n")).collect())
    assert exact and all(abs(approx[r.id_campania, r.mes] - r.n) <= max(2, 0.03 * r.n) for r in exact)


def test_rejected_files_are_broadcast_and_lines_stay(spark, sf0001):
    from contactflow.plans.campaign_load import kept_lines

    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = kept_lines(spark.read.parquet(f"{sf0001}/carga_campania.parquet"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_jobs_write_to_the_named_folder(spark, sf0001, workdir):
    spark.conf.set("contactflow.output.dir", workdir)
    try:
        contacts = jobs.load_campaign_files(spark, sf0001)
        rejects = jobs.sync_emails(spark, sf0001)
    finally:
        spark.conf.unset("contactflow.output.dir")
    assert all(f.startswith(f"file://{workdir}/") or f.startswith(f"file:{workdir}/") for f in contacts.inputFiles() + rejects.inputFiles())
    (load,) = [d for d in os.listdir(workdir) if d.startswith("campaign-load")]
    assert sorted(os.listdir(f"{workdir}/{load}")) == ["campania_eos", "campanias_paises", "detalle_contactos", "empresarios", "rechazos"]


def test_credentials_need_a_named_place(spark, workdir, monkeypatch):
    monkeypatch.delenv("CONTACTFLOW_CREDENTIALS_DIR", raising=False)
    users = spark.createDataFrame([(1,), (2,)], "id_usuario long")
    users.write.parquet(f"{workdir}/tables/usuarios.parquet")
    with pytest.raises(RuntimeError):
        jobs.provision_credentials(spark, f"{workdir}/tables", cost=4)
    monkeypatch.setenv("CONTACTFLOW_CREDENTIALS_DIR", f"{workdir}/secret")
    first = sorted(map(tuple, jobs.provision_credentials(spark, f"{workdir}/tables", cost=4).collect()))
    assert first == sorted(map(tuple, jobs.provision_credentials(spark, f"{workdir}/tables", cost=4).collect())) and len(first) == 2
    assert len([d for d in os.listdir(f"{workdir}/secret") if d.startswith("export")]) == 2
