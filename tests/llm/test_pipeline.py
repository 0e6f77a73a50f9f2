"""All stages of the corpus pipeline on empty and odd documents."""

import corpus_pipeline


def test_stages_take_empty_and_odd_documents(spark, tiny):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "tea and rain " * 9_000, "en", "a", 117_000), (3, "tea", "en", None, 3), (None, "tea", "en", "b", 3)]
    for given in ([], rows):
        docs = spark.createDataFrame(given, schema)
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, stage(spark, docs, tiny)
            if name != "packing":
                assert docs.columns == before.columns
        assert bool(given) or docs.count() == 0
        docs.collect()
