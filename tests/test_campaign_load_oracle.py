"""The campaign-load jobs return exactly the rows their reference SQL states."""

import os

import pytest

from contactflow import jobs
from contactflow.plans import campaign_load_sql as q
from tests.oracle import assert_same_rows

CASES = [
    ("clean_contact_fields", q.CLEAN_CONTACT_FIELDS_SQL),
    ("prepare_contacts", q.PREPARE_CONTACTS_SQL),
    ("load_campaign_files", q.LOAD_CAMPAIGN_FILES_SQL),
    ("load_campaign_enrolments", q.LOAD_CAMPAIGN_ENROLMENTS_SQL),
    ("load_campaign_details", q.LOAD_CAMPAIGN_DETAILS_SQL),
    ("load_campaign_countries", q.LOAD_CAMPAIGN_COUNTRIES_SQL),
    ("load_campaign_rejects", q.LOAD_CAMPAIGN_REJECTS_SQL),
    ("load_campaign_first_only", q.LOAD_CAMPAIGN_FIRST_ONLY_SQL),
    ("load_campaign_first_only_enrolments", q.LOAD_CAMPAIGN_FIRST_ONLY_ENROLMENTS_SQL),
    ("unpivot_campaign_attributes", q.UNPIVOT_CAMPAIGN_ATTRIBUTES_SQL),
    ("campaign_file_reconciliation", q.CAMPAIGN_FILE_RECONCILIATION_SQL),
    ("contact_changes", q.CONTACT_CHANGES_SQL),
    ("contact_history", q.CONTACT_HISTORY_SQL),
    ("contact_history_upkeep", q.CONTACT_HISTORY_UPKEEP_SQL),
    ("file_quality_report", q.FILE_QUALITY_REPORT_SQL),
    ("unknown_centre_names", q.UNKNOWN_CENTRE_NAMES_SQL),
    ("repeated_keys_in_files", q.REPEATED_KEYS_IN_FILES_SQL),
    ("undo_campaign_file", q.UNDO_CAMPAIGN_FILE_SQL),
    ("resent_campaign_files", q.RESENT_CAMPAIGN_FILES_SQL),
    ("call_contact_as_of", q.CALL_CONTACT_AS_OF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)
