"""Rows of a large table are picked where they lie. All texts are made up for the test."""

from contactflow.llm.picked_rows import marked, whole_sets, without


def _moved(df):
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_large_rows_are_picked_without_a_shuffle(spark):
    texts = spark.range(2000).selectExpr("id", "concat('a made up text with number ', id) text")
    ids = spark.range(0, 2000, 100)
    wanted = {r.id for r in ids.collect()}
    sets = whole_sets(texts, ids, 5)
    assert not _moved(sets)
    assert wanted <= {r.id for r in sets.collect() if len(r.tokens) == 3} and sets.count() < 200
    assert {r.id for r in without(texts, ids).collect()} == set(range(2000)) - wanted


def test_rows_are_picked_by_any_column(spark):
    tokens = spark.range(2000).selectExpr("id", "id % 50 - 25 token")
    picked = marked(tokens, spark.createDataFrame([(-25,), (7,)], "token long"), key="token")
    assert not _moved(picked)
    assert picked.filter("token in (-25, 7)").count() == 80 and picked.count() < 200
