"""The per-campaign sample has exact sizes, real distinct rows and no fixed choice."""

import os
from collections import Counter

from contactflow import jobs
from contactflow.plans.stored_tables import campaign_contact_sample


def test_sample_sizes_and_rows(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "campania_eos.parquet"))
    rows = {r.id_campania_eo: (r.id_campania, r.id_empresario) for r in table.collect()}
    sizes = Counter(c for c, _ in rows.values())
    got = jobs.campaign_contact_sample(spark, sf001).collect()
    ids = [r.id_campania_eo for r in got]
    assert len(ids) == len(set(ids))
    assert all(rows[r.id_campania_eo] == (r.id_campania, r.id_empresario) for r in got)
    assert Counter(r.id_campania for r in got) == {c: min(100, n) for c, n in sizes.items()}


def test_sample_is_uniform_enough(spark):
    # Made-up campaign of 1,000 enrolments sampled 60 times.
    df = spark.range(1000).selectExpr("id AS id_campania_eo", "1L AS id_campania", "CAST(id AS STRING) AS id_empresario")
    hits = Counter()
    for _ in range(60):
        hits.update(r.id_campania_eo for r in campaign_contact_sample(df, 100).collect())
    low = sum(hits[i] for i in range(500))
    assert 0.4 < low / 6000 < 0.6
    assert len(hits) > 900
