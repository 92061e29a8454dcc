"""HMAC-SHA256 signatures and strict JSON checks as built-in Spark expressions.

Spark has no HMAC function, so the RFC 2104 construction is spelled out with
``sha2`` and ``unhex``:  HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m)),
where K' is the key zero-padded to the 64-byte block (hashed first if longer).

The two derived pads are secrets. To keep them out of query plans and logs
they are never literals: they live in a one-row DataFrame and enter the
expression as scalar subqueries, which Spark evaluates once per query.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLOCK = 64


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """The inner and outer pads of an HMAC-SHA256 key."""
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def key_table(spark: SparkSession, key: bytes) -> DataFrame:
    """A one-row DataFrame holding the pads of ``key`` (``ipad``, ``opad``)."""
    ipad, opad = hmac_pads(key)
    schema = T.StructType([T.StructField("ipad", T.BinaryType(), False),
                           T.StructField("opad", T.BinaryType(), False)])
    return spark.createDataFrame([(bytearray(ipad), bytearray(opad))], schema)


def hmac_sha256_hex(body: Column, ipad: Column, opad: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of the raw bytes ``body``."""
    inner = F.unhex(F.sha2(F.concat(ipad, body), 256))
    return F.sha2(F.concat(opad, inner), 256)


def signature_status(body: Column, signature: Column, keys: DataFrame) -> Column:
    """``missing_signature``, ``bad_signature``, ``bad_json`` or ``accepted``.

    The signature must equal the lower-case hex digest exactly (case matters).
    The body is checked as JSON only once the signature has passed.
    """
    return _status(body, signature, keys.select("ipad").scalar(), keys.select("opad").scalar())


def _status(body: Column, signature: Column, ipad: Column, opad: Column) -> Column:
    return (F.when(signature.isNull() | (signature == ""), F.lit("missing_signature"))
            .when(~signature.eqNullSafe(hmac_sha256_hex(body, ipad, opad)), F.lit("bad_signature"))
            .when(~is_strict_json(body), F.lit("bad_json"))
            .otherwise(F.lit("accepted")))


def key_history(spark: SparkSession, keys: Sequence[tuple[dt.datetime, bytes]]) -> DataFrame:
    """Signing keys with the moment from which each was valid, until the next one (``hasta``)."""
    keys = sorted(keys)
    ends = [start.isoformat(" ") for start, _ in keys[1:]] + [None]
    rows = [(start.isoformat(" "), end, *map(bytearray, hmac_pads(key))) for (start, key), end in zip(keys, ends)]
    return (spark.createDataFrame(rows, "desde string, hasta string, ipad binary, opad binary")
            .withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("desde", "hasta")}))


def with_valid_key(df: DataFrame, moment: Column, history: DataFrame, out_col: str) -> DataFrame:
    """Adds the key (``desde``, ``ipad``, ``opad``) that was valid at ``moment``; null before the first one.

    The history holds a few keys for each year, as its caller listed them, so every task gets all of them.
    """
    keys = history.select(F.struct("desde", "ipad", "opad").alias(out_col), F.col("hasta").alias("__hasta"))
    at = df.withColumn("__at", moment)
    valid = (F.col("__at") >= F.col(out_col)["desde"]) & (F.col("__hasta").isNull() | (F.col("__at") < F.col("__hasta")))
    return at.join(F.broadcast(keys), valid, "left").drop("__at", "__hasta")


def signature_status_by_key(body: Column, signature: Column, key: Column) -> Column:
    """As ``signature_status``, with the key of ``with_valid_key``; no key verifies nothing."""
    return _status(body, signature, key["ipad"], key["opad"])


def is_strict_json(body: Column) -> Column:
    """True when the bytes are valid UTF-8 holding exactly one JSON value (RFC 8259),
    followed only by white space, with no object that repeats a name.

    ``try_parse_json`` already rejects repeated names and non-standard tokens
    such as NaN, but it ignores trailing text after the first value. Parsing the
    text also wrapped as an array element and as an object member closes that
    gap: trailing text breaks at least one of the two wrappers.
    """
    text = body.cast("string")
    return F.coalesce(
        F.is_valid_utf8(text)
        & F.try_parse_json(text).isNotNull()
        & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull(),
        F.lit(False))


def json_field(v: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a parsed JSON object when its JSON type is ``kind``
    (``string`` or ``integer``); null when absent or of another type."""
    item = F.try_variant_get(v, f"$.{name}", "variant")
    schema = F.schema_of_variant(item)
    if kind == "string":
        return F.when(schema == "STRING", F.try_variant_get(item, "$", "string"))
    whole = schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | schema.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(whole, F.try_variant_get(item, "$", "bigint"))
