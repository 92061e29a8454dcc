import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.schema.simpleString() == docs.schema.simpleString()
        counts.append(kept.count())
        docs = kept
    assert counts == sorted(counts, reverse=True) and counts[1] >= 0.95 * counts[0] and counts[-1] > 0.6 * counts[0]
    tokens = corpus_pipeline.encode(spark, docs, folder)
    assert tokens.count() == counts[-1]


def test_cutting_passages_keeps_columns_of_any_name(spark):
    passage = "this passage was made up for the test and is well over one hundred bytes long, so its second occurrence is cut out of the text "
    rows = [(1, passage + "first", "l1", "c1", True), (2, "second " + passage, "l2", None, False), (3, passage, "l3", "c3", None), (4, None, None, "c4", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, left string, cut string, missing boolean")
    out = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert out.columns == docs.columns
    found = {r.doc_id: tuple(r) for r in out.collect()}
    assert found.keys() == {1, 2, 4} and found[1] == rows[0] and found[4] == rows[3]
    assert found[2][1].startswith("second ") and len(found[2][1]) < 20 and found[2][2:] == rows[1][2:]
    assert corpus_pipeline.cut_repeated_passages(spark, docs.limit(0), "").isEmpty()
