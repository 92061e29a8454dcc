"""Reports, email sync and call-log jobs return exactly the rows of their reference SQL."""

import os

import pytest

from contactflow import jobs
from contactflow.plans import call_log_sql as cq
from contactflow.plans import email_sync_sql as eq
from contactflow.plans import stored_tables_sql as sq
from tests.oracle import assert_same_rows


def _cases(module):
    out = []
    for const in dir(module):
        if const.endswith("_SQL") and not const.startswith("_"):
            out.append((const[:-4].lower(), getattr(module, const)))
    return out


CASES = _cases(sq) + _cases(eq) + _cases(cq)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)
