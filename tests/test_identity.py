"""Identity groups and similar names against brute-force Python versions."""

import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contactflow import jobs
from contactflow.operators.components import connected_components
from contactflow.plans.identity import _name_keys


def _contacts(scale):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], scale, "empresarios.parquet")).to_pylist()


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _groups_python(rows):
    parent = {r["id_empresario"]: r["id_empresario"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in rows:
        keys = []
        mail = (r["mail"] or "").strip().lower()
        if mail:
            keys.append("m:" + mail)
        for p in (r["telefono"], r["celular"]):
            d = re.sub(r"[^0-9]", "", p or "")
            if len(d) >= 7:
                keys.append("p:" + d)
        for k in keys:
            if k in owner:
                union(owner[k], r["id_empresario"])
            else:
                owner[k] = r["id_empresario"]
    comp = {x: find(x) for x in parent}
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {x: (root, sizes[root]) for x, root in comp.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    expected = _groups_python(_contacts(scale))
    got = {r.id_empresario: (r.grupo, r.tamano)
           for r in jobs.contact_identity_clusters(spark, _folder(scale)).collect()}
    assert got == expected


def test_long_chain_and_hot_key(spark):
    # Made-up graph: a 200-node chain plus one key shared by 300 nodes.
    chain = [(f"n{i:04d}", f"k{i}") for i in range(200)] + [(f"n{i + 1:04d}", f"k{i}") for i in range(199)]
    hot = [(f"h{i:04d}", "shared") for i in range(300)]
    lonely = [("z9999",)]
    nodes = spark.createDataFrame([(n,) for n, _ in chain + hot] + lonely, "node string").distinct()
    m = spark.createDataFrame(chain + hot, "node string, key string")
    got = {r.node: r.label for r in connected_components(nodes, m).collect()}
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(200))
    assert all(got[f"h{i:04d}"] == "h0000" for i in range(300))
    assert got["z9999"] == "z9999"


def _grams(name):
    form = re.sub(r"\s+", " ", name).strip().lower()
    return {form[i:i + 3] for i in range(len(form) - 2)}


def test_similar_names_are_exact_and_complete(spark):
    rows = [r for r in _contacts("sf0.01") if r["id_pais"] is not None]
    by_country = {}
    for r in rows:
        g = _grams(r["nombre"])
        if g:
            by_country.setdefault(r["id_pais"], []).append((r["id_empresario"], g))
    expected = {}
    for people in by_country.values():
        for i, (a, ga) in enumerate(people):
            for b, gb in people[i + 1:]:
                s = len(ga & gb) / len(ga | gb)
                if s >= 0.8:
                    expected[tuple(sorted((a, b)))] = s
    got = {(r.id_a, r.id_b): r.similitud for r in jobs.similar_contact_names(spark, _folder("sf0.01")).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_merge_keeps_one_survivor_per_group(spark):
    folder = _folder("sf0.01")
    groups = {r.grupo for r in jobs.contact_identity_clusters(spark, folder).collect()}
    survivors = jobs.merge_contact_clusters(spark, folder)
    ids = [r.id_empresario for r in survivors.select("id_empresario").collect()]
    assert sorted(ids) == sorted(groups)
    assert survivors.filter(F.col("nombre").isNull() | F.col("sexo").isNull()).count() == 0


def test_repointed_enrolments_follow_groups(spark):
    folder = _folder("sf0.01")
    groups = {r.id_empresario: r.grupo for r in jobs.contact_identity_clusters(spark, folder).collect()}
    eos = pq.read_table(os.path.join(folder, "campania_eos.parquet")).to_pylist()
    got = {r.id_campania_eo: (r.id_empresario, r.id_empresario_original, r.id_campania)
           for r in jobs.repointed_enrolments(spark, folder).collect()}
    assert got == {e["id_campania_eo"]: (groups.get(e["id_empresario"], e["id_empresario"]), e["id_empresario"],
                                         e["id_campania"]) for e in eos}


def test_similar_names_on_awkward_rows(spark):
    from contactflow.plans.identity import similar_contact_names

    # Made-up contacts: repeated grams, Unicode spaces, case, short names, missing country,
    # a repeated id, and identical names in two countries.
    rows = [("c01", "Ana Ana Anabel", 1), ("c02", "ana\u2003 ana\u00a0anabel", 1), ("c03", "ANA ANA ANABELA", 1),
            ("c04", "aaaa", 1), ("c05", "aaaaa", 1), ("c06", "ab", 1), ("c07", "ab", 1),
            ("c08", "Rosa Ruiz", 2), ("c09", "Rosa Ruiz", 3), ("c10", " Rosa Ruiz ", 2),
            ("c11", "Rosa Ruiz", None), ("c12", "Luisa Paz", 2), ("c12", "Luisa Paz", 2), ("c13", "Luisa Paz", 2)]
    df = spark.createDataFrame([(i, n, p, "", "", "", "") for i, n, p in rows],
                               "id_empresario string, nombre string, id_pais int, mail string, telefono string, "
                               "celular string, sexo string")
    people = {}
    for i, n, p in rows:
        if p is not None and _grams(n):
            people.setdefault((i, p), _grams(n))
    expected = {}
    for (a, pa), ga in people.items():
        for (b, pb), gb in people.items():
            if pa == pb and a < b:
                s = len(ga & gb) / len(ga | gb)
                if s >= 0.8:
                    expected[(a, b)] = s
    got = [(r.id_a, r.id_b, r.similitud) for r in similar_contact_names(df).collect()]
    assert len(got) == len({(a, b) for a, b, _ in got})
    assert {(a, b): s for a, b, s in got} == pytest.approx(expected)
    assert ("c04", "c05") in expected and ("c01", "c02") in expected and ("c08", "c10") in expected


def test_similar_names_share_a_key_that_few_others_have(spark):
    from contactflow.plans.identity import similar_contact_names

    # Made-up names of one country: all share their rarest kind of gram, some differ in the last letter, some are long.
    rng = random.Random(5)
    syllables = [c + v for c in "bdlmnrst" for v in "aeiou"]
    names = ["".join(rng.choices(syllables, k=rng.choice((3, 5, 6, 21, 30)))) + " wzk" for _ in range(400)]
    names += [n[:-1] for n in names[:100]] + [n + "xy" for n in names[50:250]] + names[:20]
    df = spark.createDataFrame([(f"c{i:04d}", n, 1) for i, n in enumerate(names)], "id_empresario string, nombre string, id_pais long")
    sets = [_grams(n) for n in names]
    expected = {(f"c{i:04d}", f"c{j:04d}") for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b)}
    assert {(r.id_b, r.id_a) for r in similar_contact_names(df).collect()} == expected

    schema = "name string, id_pais long, n int, key long"
    short = df.filter("length(nombre) < 20").selectExpr("id_empresario", "id_pais", "transform(sequence(1, length(nombre) - 2), i -> xxhash64(substr(nombre, i, 3))) hashes")
    met = short.mapInArrow(_name_keys(0.8), schema).groupBy("key").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert met < short.count() * 20
