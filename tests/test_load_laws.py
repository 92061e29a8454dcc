"""Laws of the campaign load over the stored test tables: every file line is either
applied or rejected (never both, never lost), each applied line gets exactly one new
enrolment, and new ids are unique, dense and above the stored maximum."""

import os
from collections import Counter

from pyspark.sql import functions as F

from contactflow import jobs
from contactflow.plans import campaign_load as cl
from contactflow.sources.tables import TableSet


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_lines_are_applied_or_rejected(spark):
    t = TableSet(spark, _folder("sf0.01"))
    lines = t.carga_campania.select("archivo", "fila").distinct()
    kept = Counter(tuple(r) for r in cl.kept_lines(t.carga_campania).select("archivo", "fila").collect())
    rejected = Counter(tuple(r) for r in cl.load_rejects(t.carga_campania).select("archivo", "fila").collect())
    assert not (set(kept) & set(rejected))
    assert set(kept) | set(rejected) == {tuple(r) for r in lines.collect()}


def test_new_ids_are_dense_unique_and_above_the_stored_maximum(spark):
    folder = _folder("sf0.01")
    t = TableSet(spark, folder)
    old_max = t.campania_eos.agg(F.max("id_campania_eo")).first()[0] or 0
    enrol = jobs.load_campaign_enrolments(spark, folder)
    stats = enrol.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id_campania_eo").alias("d"),
                      F.min("id_campania_eo").alias("lo"), F.max("id_campania_eo").alias("hi")).first()
    kept = cl.kept_lines(t.carga_campania).count()
    assert stats.n == stats.d == kept
    assert stats.lo == old_max + 1 and stats.hi == old_max + kept
