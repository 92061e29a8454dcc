"""Requests are verified with the key that was valid at their capture. Keys and requests are made up for the test."""

import datetime as dt
import hashlib
import hmac

from contactflow.functions.signing import key_history
from contactflow.plans.events import verify_with_key_history

OLD, NEW = (dt.datetime(2024, 1, 1), b"old"), (dt.datetime(2024, 3, 1, 12), b"new" * 40)


def _status(spark, keys):
    at = [dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1, 11, 59, 59), dt.datetime(2024, 3, 1, 12), dt.datetime(2025, 1, 1)]
    rows = [(10 * i + j, moment, b"{}", hmac.new(key, b"{}", hashlib.sha256).hexdigest()) for i, moment in enumerate(at) for j, (_, key) in enumerate((OLD, NEW))]
    events = spark.createDataFrame(rows, "event_id long, recibido timestamp_ntz, body binary, signature string")
    return {r.event_id: (r.status, r.clave_desde) for r in verify_with_key_history(events, key_history(spark, keys)).collect()}


def test_each_request_has_the_key_of_its_time(spark):
    good, bad, first, second = "accepted", "bad_signature", dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    want = {0: (bad, None), 1: (bad, None), 10: (good, first), 11: (bad, first), 20: (good, first), 21: (bad, first),
            30: (bad, second), 31: (good, second), 40: (bad, second), 41: (good, second)}
    assert _status(spark, [NEW, OLD]) == want
    later = _status(spark, [OLD, NEW, (dt.datetime(2024, 6, 1), b"later")])
    assert {i: later[i] for i in range(32) if i in later} == {i: want[i] for i in range(32) if i in want}
