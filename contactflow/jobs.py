"""Ready-to-run jobs: each reads the application tables from a folder of Parquet
files and returns its result as a DataFrame (nothing is collected).

Every function takes ``(spark, folder)``; ``folder`` holds one
``{table}.parquet`` per table. Jobs that must persist something (stream
checkpoints, staged ids, the credentials they generate) write under the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.plans import analytics as an
from contactflow.plans import answer_model as am
from contactflow.plans import call_forecast as cf
from contactflow.plans import call_lists as cls
from contactflow.plans import call_log as cg
from contactflow.plans import campaign_load as cl
from contactflow.plans import credentials as cr
from contactflow.plans import csv_loads as cv
from contactflow.plans import email_sync as es
from contactflow.plans import events as ev
from contactflow.plans import history_upkeep as hu
from contactflow.plans import identity as idn
from contactflow.plans import incremental_load as il
from contactflow.plans import stored_tables as st
from contactflow.session import OUTPUT_CONF, new_work_path, shared_dir, written
from contactflow.sources.tables import TableSet


# ----------------------------------------------------------------- campaign load

def clean_contact_fields(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cl.clean_contact_fields(t.carga_campania, t.paises, t.centros)


def prepare_contacts(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cl.prepare_contacts(t.carga_campania, t.paises, t.centros)


def load_campaign_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the new contact, enrolment, attribute and country tables and the rejected
    lines to a new folder; returns the contacts."""
    t = TableSet(spark, folder)
    load = cl.load_campaign(t.carga_campania, t.paises, t.centros, t.empresarios, t.campania_eos, t.campanias_paises)
    return _written_load(t, load)


def _written_load(t: TableSet, load: cl.CampaignLoad) -> DataFrame:
    base = t.spark.conf.get(OUTPUT_CONF, None) or shared_dir(t.spark)
    paths = cl.write_campaign_load(load, t.campania_eos, t.detalle_contactos, f"{base.rstrip('/')}/campaign-load-{uuid.uuid4().hex[:12]}")
    return t.spark.read.parquet(paths["empresarios"])


def load_campaign_csv(spark: SparkSession, folder: str) -> DataFrame:
    """As ``load_campaign_files``, from the bytes of CSV files in ``archivos_campania``."""
    t = TableSet(spark, folder)
    records = written(cv.campaign_records(t.archivos_campania), "campaign-csv-records")
    return _written_load(t, cv.load_campaign_records(
        records, t.paises, t.centros, t.empresarios, t.campania_eos, t.campanias_paises))


def load_campaign_csv_details(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute rows that loading the CSV files of ``archivos_campania`` appends."""
    t = TableSet(spark, folder)
    lines = written(cv.campaign_records(t.archivos_campania), "campaign-csv-records").filter("not sobran")
    return written(cv.new_details(lines, cl.new_enrolments(lines, t.campania_eos)), "load-campaign-csv-details")


def load_campaigns_in_parallel(spark: SparkSession, folder: str) -> DataFrame:
    """Two loads at the same time, each with about half of the files, on one set of tables;
    returns the enrolments that they append, with file and line."""
    t, root = TableSet(spark, folder), new_work_path(spark, "campaign-tables")
    buckets = _buckets(t)
    il.start_store(spark, root, t.empresarios, t.campania_eos, t.detalle_contactos, t.campanias_paises, buckets)
    half = F.pmod(F.xxhash64("archivo"), F.lit(2))
    return il.load_together(spark, root, [t.carga_campania.filter(half == n) for n in range(2)],
                            t.paises, t.centros, buckets)[il.ENROLLED]


def undo_campaign_file(spark: SparkSession, folder: str, archivo: str | None = None) -> DataFrame:
    """Loads all files, then takes one back: ``archivo``, or the accepted file with the most
    lines. Returns the contacts."""
    t, root = TableSet(spark, folder), new_work_path(spark, "campaign-tables")
    buckets = _buckets(t)
    il.start_store(spark, root, t.empresarios, t.campania_eos, t.detalle_contactos, t.campanias_paises, buckets)
    loaded = il.load_new_files(spark, root, t.carga_campania, t.paises, t.centros, buckets)
    if archivo is None:
        longest = cl.accepted_lines(t.carga_campania).groupBy("archivo").count().orderBy(F.desc("count"), "archivo").first()
        if longest is None:
            return loaded["empresarios"]
        archivo = longest.archivo
    return il.undo_file(spark, root, archivo, t.carga_campania, t.paises, t.centros, buckets)["empresarios"]


def resent_campaign_files(spark: SparkSession, folder: str) -> DataFrame:
    return cl.resent_files(TableSet(spark, folder).carga_campania)


def load_campaign_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return written(cl.new_enrolments(t.carga_campania, t.campania_eos).select(
        "id_campania_eo", "id_empresario", "id_campania"), "load-campaign-enrolments")


def load_campaign_details(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    enrol = cl.new_enrolments(t.carga_campania, t.campania_eos)
    return written(cl.new_details(t.carga_campania, enrol), "load-campaign-details")


def load_campaign_countries(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cl.campaign_countries(t.carga_campania, t.paises, t.campanias_paises)


def load_campaign_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return written(cl.load_rejects(TableSet(spark, folder).carga_campania), "load-campaign-rejects")


def load_campaign_first_only(spark: SparkSession, folder: str) -> DataFrame:
    """Enrols each contact once per file. Writes the new enrolments and their attribute
    rows, both from the same numbered lines; returns the attribute rows."""
    t = TableSet(spark, folder)
    numbered = cl.first_only_enrolments(t.carga_campania, t.campania_eos)
    written(numbered.select("id_campania_eo", "id_empresario", "id_campania"), "load-campaign-first-only-enrolments")
    return written(cl.first_only_details(numbered), "load-campaign-first-only")


def load_campaign_first_only_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """The enrolments the once-per-file load variant appends."""
    t = TableSet(spark, folder)
    return cl.first_only_enrolments(t.carga_campania, t.campania_eos).select(
        "id_campania_eo", "id_empresario", "id_campania")


def unpivot_campaign_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return cl.unpivot_campaign_attributes(TableSet(spark, folder).carga_campania)


def campaign_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cl.file_reconciliation(t.carga_campania, t.empresarios)


def contact_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cl.contact_changes(t.carga_campania, t.paises, t.centros, t.empresarios)


def contact_history(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return written(cl.contact_history(t.carga_campania, t.paises, t.centros, t.empresarios), "contact-history")


def _buckets(t: TableSet) -> int:
    return max(8, t.empresarios.count() // 1_000_000)  # about a million contacts in each


def contact_history_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign file changes in the contacts' history, which is written file by file."""
    t, root = TableSet(spark, folder), new_work_path(spark, "contact-history")
    buckets = _buckets(t)
    hu.start_history(spark, root, t.empresarios, buckets)
    return hu.record_files(spark, root, t.carga_campania, t.paises, t.centros, buckets)[hu.REPORT].drop("subido_en")


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cl.file_quality_report(t.carga_campania, t.paises)


def unknown_centre_names(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cl.unknown_centre_names(t.carga_campania, t.paises, t.centros)


def repeated_keys_in_files(spark: SparkSession, folder: str) -> DataFrame:
    return cl.repeated_keys_in_files(TableSet(spark, folder).carga_campania)


# ----------------------------------------------------------------- stored tables

def campaign_enrolment_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return st.campaign_enrolment_summary(t.campania_eos, t.empresarios)


def campaign_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return st.campaign_overlap(TableSet(spark, folder).campania_eos)


def contacts_never_enrolled(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return st.contacts_never_enrolled(t.empresarios, t.campania_eos)


def contact_last_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return st.contact_last_campaign(TableSet(spark, folder).campania_eos)


def email_domain_summary(spark: SparkSession, folder: str) -> DataFrame:
    return st.email_domain_summary(TableSet(spark, folder).empresarios)


def signups_per_centre_month(spark: SparkSession, folder: str) -> DataFrame:
    return st.signups_per_centre_month(TableSet(spark, folder).empresarios)


def top_centres_per_country(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return st.top_centres_per_country(t.empresarios, t.centros)


def discount_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return st.discount_by_country(TableSet(spark, folder).empresarios)


def enrolment_attributes_wide(spark: SparkSession, folder: str) -> DataFrame:
    return st.enrolment_attributes_wide(TableSet(spark, folder).detalle_contactos)


def attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    return st.attribute_profile(TableSet(spark, folder).detalle_contactos)


def orphan_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return st.orphan_enrolments(t.campania_eos, t.empresarios)


def orphan_details(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return st.orphan_details(t.detalle_contactos, t.campania_eos)


def duplicate_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    return st.duplicate_enrolments(TableSet(spark, folder).campania_eos)


def merge_duplicate_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    return written(st.merge_duplicate_enrolments(TableSet(spark, folder).campania_eos), "merge-duplicate-enrolments")


def dedupe_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    return written(st.dedupe_detail_rows(TableSet(spark, folder).detalle_contactos), "dedupe-detail-rows")


def campaign_country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return st.campaign_country_coverage(t.campanias_paises, t.campania_eos, t.empresarios)


def campaign_contact_sheet(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return st.campaign_contact_sheet(t.campania_eos, t.empresarios, t.detalle_contactos, t.paises)


def campaign_contact_sample(spark: SparkSession, folder: str) -> DataFrame:
    return st.campaign_contact_sample(TableSet(spark, folder).campania_eos)


# ----------------------------------------------------------------- email sync

def sync_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the users table after all corrections, and the rejected corrections with
    their reason; returns the users."""
    t = TableSet(spark, folder)
    written(es.sync_email_rejects(t.correcciones_correo), "sync-emails-rejects")
    return written(es.sync_emails(t.usuarios, t.correcciones_correo), "sync-emails")


def sync_emails_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the users table after the correction files in ``archivos_correo``, and the
    rejected corrections; returns the users."""
    t = TableSet(spark, folder)
    users, rejects = cv.sync_email_records(t.usuarios, written(cv.correction_records(t.archivos_correo), "correction-csv-records"))
    written(rejects, "sync-emails-csv-rejects")
    return written(users, "sync-emails-csv")


def sync_emails_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return es.sync_email_rejects(TableSet(spark, folder).correcciones_correo)


def user_email_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return es.user_email_changes(t.usuarios, t.correcciones_correo)


def shared_user_emails(spark: SparkSession, folder: str) -> DataFrame:
    return es.shared_user_emails(TableSet(spark, folder).usuarios)


# ----------------------------------------------------------------- call log

def reset_call_flags(spark: SparkSession, folder: str) -> DataFrame:
    return written(cg.reset_call_flags(TableSet(spark, folder).registro_llamadas), "reset-call-flags")


def calls_per_agent_day(spark: SparkSession, folder: str) -> DataFrame:
    return cg.calls_per_agent_day(TableSet(spark, folder).registro_llamadas)


def stuck_calls(spark: SparkSession, folder: str) -> DataFrame:
    return cg.stuck_calls(TableSet(spark, folder).registro_llamadas)


def call_attempts_per_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    return cg.call_attempts_per_enrolment(TableSet(spark, folder).registro_llamadas)


def campaign_call_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cg.campaign_call_funnel(t.campania_eos, t.registro_llamadas)


def answer_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return cg.answer_rate_by_hour(TableSet(spark, folder).registro_llamadas)


def agent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return cg.agent_sessions(TableSet(spark, folder).registro_llamadas)


def agent_max_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    return cg.agent_max_concurrency(TableSet(spark, folder).registro_llamadas)


def top_agents_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return cg.top_agents_per_month(TableSet(spark, folder).registro_llamadas)


def late_call_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cg.late_call_rows(TableSet(spark, folder).registro_llamadas)


def orphan_calls(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cg.orphan_calls(t.registro_llamadas, t.campania_eos, t.usuarios)


def answer_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return cg.answer_rate_by_country(t.registro_llamadas, t.campania_eos, t.empresarios, t.paises)


def call_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the analysis table of all calls, partitioned by month."""
    t = TableSet(spark, folder)
    return written(cg.call_history(t.registro_llamadas, t.usuarios, t.campania_eos, t.empresarios, t.paises, t.centros),
                   "call-history", partition_by=("mes",))


def call_contact_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every call with its contact's record as it stood when the call was made."""
    t = TableSet(spark, folder)
    history = cl.contact_history(t.carga_campania, t.paises, t.centros, t.empresarios)
    return cg.call_contact_as_of(t.registro_llamadas, t.campania_eos, history)


def agent_call_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the agents' lists of contacts that still have to be called."""
    t = TableSet(spark, folder)
    return written(cls.agent_call_lists(t.campania_eos, t.empresarios, t.registro_llamadas, t.usuarios), "agent-call-lists")


def call_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Learns the calls per hour before December 2024, saves the model, and compares its
    forecast for four weeks with the calls that came."""
    calls, start = TableSet(spark, folder).registro_llamadas, dt.datetime(2024, 12, 1)
    model = written(cf.train(calls, start), "call-volume-model")
    return cf.compared(cf.forecast(model, start), calls)


# ----------------------------------------------------------------- signed events

# Where the webhook signing key comes from: a Spark setting, or else the environment.
WEBHOOK_KEY_CONF = "contactflow.webhook.key"
WEBHOOK_KEY_VARIABLE = "CONTACTFLOW_WEBHOOK_KEY"


def webhook_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(WEBHOOK_KEY_CONF, None) or os.environ.get(WEBHOOK_KEY_VARIABLE)
    if not key:
        raise RuntimeError(f"no webhook signing key: set {WEBHOOK_KEY_CONF} or {WEBHOOK_KEY_VARIABLE}")
    return key.encode("utf-8")


def ingest_signed_events(spark: SparkSession, folder: str) -> DataFrame:
    labelled = ev.ingest_signed_events(TableSet(spark, folder).webhook_eventos, webhook_key(spark))
    return written(labelled, "signed-events", partition_by=("status",))


def decode_event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return ev.decode_event_payloads(TableSet(spark, folder).webhook_eventos, webhook_key(spark))


def event_status_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ev.event_status_per_hour(TableSet(spark, folder).webhook_eventos, webhook_key(spark))


def call_state_from_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.latest_call_events(TableSet(spark, folder).webhook_eventos, webhook_key(spark))


def apply_call_events(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return written(ev.apply_call_events(t.registro_llamadas, t.webhook_eventos, webhook_key(spark)), "apply-call-events")


def call_event_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return ev.call_event_discrepancies(t.registro_llamadas, ev.accepted_events(t.webhook_eventos, webhook_key(spark)))


def delivery_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ev.delivery_lag_quantiles(TableSet(spark, folder).webhook_eventos, webhook_key(spark))


def event_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return ev.event_counts_per_minute(TableSet(spark, folder).webhook_eventos, webhook_key(spark))


# ----------------------------------------------------------------- approximate reports

def call_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return an.call_duration_quantiles(t.registro_llamadas, t.campania_eos)


def approx_contacts_called(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return an.approx_contacts_called(t.registro_llamadas, t.campania_eos)


def attribute_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return an.attribute_heavy_hitters(TableSet(spark, folder).detalle_contactos)


def unknown_country_names(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return an.unknown_country_names(t.carga_campania, t.paises)


def answer_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Trains on calls before December 2024, saves the model under the shared
    folder and returns the scores of the later labelled calls."""
    path = new_work_path(spark, "answer-probability-model")
    _, scored = am.fit_and_score(TableSet(spark, folder).registro_llamadas, "2024-12-01", path)
    return scored


# ----------------------------------------------------------------- contact identity

def contact_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return written(idn.contact_identity_clusters(TableSet(spark, folder).empresarios), "contact-identity-clusters")


def merge_contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving record of every identity group (the re-pointed enrolments
    come from ``identity.merge_contact_clusters``)."""
    t = TableSet(spark, folder)
    survivors, _ = idn.merge_contact_clusters(t.empresarios, t.campania_eos)
    return survivors


def similar_contact_names(spark: SparkSession, folder: str) -> DataFrame:
    return idn.similar_contact_names(TableSet(spark, folder).empresarios)


# ----------------------------------------------------------------- credentials

# The folder for stored credentials and their CSV export. It holds plaintext passwords,
# so it has no default.
CREDENTIALS_CONF = "contactflow.credentials.dir"
CREDENTIALS_VARIABLE = "CONTACTFLOW_CREDENTIALS_DIR"


def provision_credentials(spark: SparkSession, folder: str, cost: int = 12) -> DataFrame:
    """A stored password and bcrypt hash for every user, also exported as a headed CSV.

    Both go to the folder named by the caller's setting; later runs with the same
    folder return the same pairs.
    """
    place = spark.conf.get(CREDENTIALS_CONF, None) or os.environ.get(CREDENTIALS_VARIABLE)
    if not place:
        raise RuntimeError(f"no place for credentials: set {CREDENTIALS_CONF} or {CREDENTIALS_VARIABLE}")
    place = place.rstrip("/")
    t = TableSet(spark, folder)
    creds = (cr.provision_credentials(t.usuarios, "id_usuario", f"{place}/store", cost)
             .join(t.usuarios.select("id_usuario"), "id_usuario", "left_semi")
             .select("id_usuario", "contrasena", "contrasena_encriptada"))
    cr.export_credentials(creds, f"{place}/export-{uuid.uuid4().hex[:12]}")
    return creds


def repointed_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolments with their contact replaced by the surviving contact of its identity group."""
    t = TableSet(spark, folder)
    _, repointed = idn.merge_contact_clusters(t.empresarios, t.campania_eos)
    return repointed


def repointed_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute rows moved from duplicate enrolments to the kept enrolment, repeats removed."""
    t = TableSet(spark, folder)
    return st.repoint_details(t.detalle_contactos, st.merge_duplicate_enrolments(t.campania_eos))


def repointed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The call log with calls of duplicate enrolments moved to the kept enrolment."""
    t = TableSet(spark, folder)
    return st.repoint_calls(t.registro_llamadas, st.merge_duplicate_enrolments(t.campania_eos))
