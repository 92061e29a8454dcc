"""Jobs with several results write them all."""

import glob

from contactflow import jobs
from contactflow.session import OUTPUT_CONF


def _written(spark, folder, name):
    # names end in a random part of their own
    (path,) = [p for p in glob.glob(f"{folder}/{name}-*") if len(p.rsplit(f"{name}-")[-1]) == 12]
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)


def test_rejects_and_enrolments_are_written(spark, sf0001, workdir):
    spark.conf.set(OUTPUT_CONF, workdir)
    try:
        users = jobs.sync_emails(spark, sf0001)
        details = jobs.load_campaign_first_only(spark, sf0001)
    finally:
        spark.conf.unset(OUTPUT_CONF)
    assert _written(spark, workdir, "sync-emails") == sorted(map(tuple, users.collect()), key=repr)
    assert _written(spark, workdir, "sync-emails-rejects") == sorted(map(tuple, jobs.sync_emails_rejects(spark, sf0001).collect()), key=repr)
    enrolments = _written(spark, workdir, "load-campaign-first-only-enrolments")
    assert enrolments == sorted(map(tuple, jobs.load_campaign_first_only_enrolments(spark, sf0001).collect()), key=repr)
    assert {r.id_campania_eo for r in details.collect()} == {e[0] for e in enrolments}
