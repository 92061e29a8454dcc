"""Call lists and the call forecast, against plain versions over the same tables."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from contactflow import jobs
from contactflow.plans import call_forecast as cf
from contactflow.plans.call_lists import agent_call_lists

ROOT = os.environ["TEST_DATA_DIR"]


def _table(scale, name):
    return pq.read_table(f"{ROOT}/{scale}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_call_lists(spark, scale):
    answered, tries, cases = set(), Counter(), defaultdict(list)
    for c in _table(scale, "registro_llamadas"):
        tries[c["id_campania_eo"]] += 1
        if c["resultado"] == "contestada":
            answered.add(c["id_campania_eo"])
    for e in _table(scale, "campania_eos"):
        cases[e["id_campania"], e["id_empresario"]].append(e["id_campania_eo"])
    callable_ = {e["id_empresario"] for e in _table(scale, "empresarios") if e["telefono"] or e["celular"]}
    want = {(*case, min(ids), sum(tries[i] for i in ids)) for case, ids in cases.items() if case[1] in callable_ and not answered & set(ids)}

    rows = jobs.agent_call_lists(spark, f"{ROOT}/{scale}").collect()
    assert len(rows) == len(want) and {tuple(r[:4]) for r in rows} == want
    lists = {u["id_usuario"]: [] for u in _table(scale, "usuarios") if u["rol"] == "agente"}
    for r in rows:
        lists[r.id_usuario].append((r.orden, r.intentos))
    assert max(map(len, lists.values())) - min(map(len, lists.values())) <= 1
    for own in lists.values():
        own.sort()
        assert [place for place, _ in own] == list(range(1, len(own) + 1))
        assert [n for _, n in own] == sorted(n for _, n in own)


def test_call_lists_without_agents(spark, sf0001):
    t = jobs.TableSet(spark, sf0001)
    assert agent_call_lists(t.campania_eos, t.empresarios, t.registro_llamadas, t.usuarios.filter("rol <> 'agente'")).isEmpty()


def test_forecast_beats_repeating_the_last_four_weeks(spark):
    rows = jobs.call_volume_forecast(spark, f"{ROOT}/sf0.1").collect()
    start = dt.datetime(2024, 12, 1)
    per_hour = Counter(c["inicio"].replace(minute=0, second=0, microsecond=0) for c in _table("sf0.1", "registro_llamadas"))
    assert sorted((r.hora, r.llamadas) for r in rows) == [(h, per_hour[h]) for h in (start + dt.timedelta(hours=i) for i in range(672))]
    assert all(math.isfinite(r.prevision) and r.prevision >= 0 for r in rows)
    error = sum((r.prevision - r.llamadas) ** 2 for r in rows)
    assert error <= sum((per_hour[r.hora - dt.timedelta(days=28)] - r.llamadas) ** 2 for r in rows)


def test_forecast_learns_the_week_and_nothing_from_later_calls(spark):
    # calls made up for the test: as many as the hour of the day says, none on Sundays
    until = dt.datetime(2024, 6, 3)
    hours = [until + dt.timedelta(hours=i) for i in range(-24 * 7 * 30, 24)]
    past = [(h + dt.timedelta(minutes=m),) for h in hours if h.weekday() < 6 and h < until for m in range(h.hour % 5)]
    later = [(until + dt.timedelta(seconds=i),) for i in range(500)]
    calls = spark.createDataFrame(past + later, "inicio timestamp_ntz")
    got = {r.hora: r.prevision for r in cf.forecast(cf.train(calls, until), until, 24 * 7).collect()}
    assert got == {h: (h.hour % 5 if h.weekday() < 6 else 0) for h in (until + dt.timedelta(hours=i) for i in range(24 * 7))}
    assert {r.prevision for r in cf.forecast(cf.train(calls.limit(0), until), until).collect()} == {0.0}
