"""Name-to-id lookups and key joins on small hand-built tables with awkward rows:
repeated dimension names, unknown and null names, names that exist only in
another scope, and repeated keys on both sides of a link; and the row bound that decides
whether a dimension is broadcast."""

from contactflow.functions.cleaning import MISSING_TOKENS, null_if_in


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_null_if_in_matches_tokens_exactly(spark):
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [("na ",), ("nan",), ("x",), (None,)], "c string")
    kept = [r[0] for r in df.select(null_if_in("c")).collect() if r[0] is not None]
    assert sorted(kept) == sorted(t for t in ["na ", "nan", "x"] if t not in MISSING_TOKENS)

