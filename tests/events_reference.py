"""Brute-force Python versions of the signed-event rules, for checking the Spark jobs."""

import datetime as dt
import hashlib
import hmac
import json


def _no_dup_names(pairs):
    names = [k for k, _ in pairs]
    if len(names) != len(set(names)):
        raise ValueError("repeated name")
    return dict(pairs)


def _reject_constant(token):
    raise ValueError(token)


def status(body: bytes, signature, key: bytes) -> str:
    if signature is None or signature == "":
        return "missing_signature"
    if hmac.new(key, body, hashlib.sha256).hexdigest() != signature:
        return "bad_signature"
    try:
        json.loads(body.decode("utf-8"), object_pairs_hook=_no_dup_names,
                   parse_constant=_reject_constant)
    except (ValueError, UnicodeDecodeError):
        return "bad_json"
    return "accepted"


def decoded(body: bytes) -> dict:
    obj = json.loads(body.decode("utf-8"))
    if not isinstance(obj, dict):
        obj = {}

    def text(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def whole(k):
        v = obj.get(k)
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    ts = text("ts")
    try:
        ts_val = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S") if ts else None
    except ValueError:
        ts_val = None
    return {"evento": text("evento"), "id_llamada": whole("id_llamada"), "agente": whole("agente"),
            "ts": ts_val, "duracion": whole("duracion"), "nota": text("nota")}
