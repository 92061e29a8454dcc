"""Approximate jobs checked against exact brute-force answers within their stated error."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from contactflow import jobs
from contactflow.plans.analytics import fold_name


def _rows(scale, table):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{table}.parquet")).to_pylist()


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    if v not in values:
        return False
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    return hi >= exact - 0.01 * n and lo <= exact + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_call_duration_quantiles(spark, scale):
    eo = {r["id_campania_eo"]: r["id_campania"] for r in _rows(scale, "campania_eos")}
    per = defaultdict(list)
    for c in _rows(scale, "registro_llamadas"):
        if c["resultado"] == "contestada" and c["fin"] is not None and c["id_campania_eo"] in eo:
            per[eo[c["id_campania_eo"]]].append(int((c["fin"] - c["inicio"]).total_seconds()))
    got = jobs.call_duration_quantiles(spark, _folder(scale)).collect()
    assert {r.id_campania for r in got} == set(per)
    for r in got:
        v = per[r.id_campania]
        assert r.llamadas == len(v)
        assert _rank_ok(v, 0.5, r.p50) and _rank_ok(v, 0.9, r.p90) and _rank_ok(v, 0.99, r.p99)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_contacts_called(spark, scale):
    eo = {r["id_campania_eo"]: (r["id_campania"], r["id_empresario"]) for r in _rows(scale, "campania_eos")}
    per = defaultdict(set)
    for c in _rows(scale, "registro_llamadas"):
        if c["id_campania_eo"] in eo:
            camp, who = eo[c["id_campania_eo"]]
            per[(camp, c["inicio"].date().replace(day=1))].add(who)
    got = {(r.id_campania, r.mes): r.contactos for r in jobs.approx_contacts_called(spark, _folder(scale)).collect()}
    assert set(got) == set(per)
    for k, s in per.items():
        assert abs(got[k] - len(s)) <= max(2, 0.03 * len(s))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_attribute_heavy_hitters(spark, scale):
    freq = defaultdict(Counter)
    for r in _rows(scale, "detalle_contactos"):
        if r["valor_detalle"] is not None:
            freq[r["nombre_detalle"]][r["valor_detalle"]] += 1
    got = {(r.nombre_detalle, r.valor_detalle): r.veces
           for r in jobs.attribute_heavy_hitters(spark, _folder(scale)).collect()}
    for name, cnt in freq.items():
        n = sum(cnt.values())
        for v, f in cnt.items():
            if f >= 0.01 * n:
                assert (name, v) in got
        for (gname, v), est in got.items():
            if gname == name:
                assert cnt[v] >= 0.005 * n
                assert abs(est - cnt[v]) <= 0.005 * n


def test_frequent_items_with_tiny_summary(spark):
    # Made-up skewed values: one value holds a third of the rows.
    from contactflow.plans.analytics import heavy_hitters
    rows = [("a", "hot")] * 3000 + [("a", f"v{i % 500}") for i in range(6000)] + [("b", "x")] * 10
    df = spark.createDataFrame(rows, "g string, v string").repartition(7)
    got = {(r.g, r.v): r.veces for r in heavy_hitters(df, "g", "v", share=0.3, tracked=20).collect()}
    assert set(got) == {("a", "hot"), ("b", "x")}
    assert 3000 - 9000 / 21 <= got[("a", "hot")] <= 3000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unknown_country_names(spark, scale):
    paises = _rows(scale, "paises")
    names = {p["nombre"] for p in paises}
    missing = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
               "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
    cnt = Counter(r["pais"] for r in _rows(scale, "carga_campania")
                  if r["pais"] is not None and r["pais"] not in missing and r["pais"] not in names)
    expected = {}
    for name, n in cnt.items():
        ids = [p["id_pais"] for p in paises if fold_name(p["nombre"]) == fold_name(name)]
        expected[name] = (n, min(ids) if ids else None)
    got = {r.pais: (r.filas, r.id_sugerido) for r in jobs.unknown_country_names(spark, _folder(scale)).collect()}
    assert got == expected


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_answer_model_scores_later_calls_with_useful_auc(spark):
    import datetime as dt
    scale = "sf0.1"
    calls = {c["id_llamada"]: c for c in _rows(scale, "registro_llamadas")}
    got = {r.id_llamada: r.probabilidad for r in jobs.answer_probability_model(spark, _folder(scale)).collect()}
    expected_ids = {k for k, c in calls.items()
                    if c["resultado"] is not None and c["inicio"] >= dt.datetime(2024, 12, 1)}
    assert set(got) == expected_ids
    assert all(0.0 <= p <= 1.0 for p in got.values())
    auc = _auc([(p, int(calls[k]["resultado"] == "contestada")) for k, p in got.items()])
    assert auc >= 0.62
