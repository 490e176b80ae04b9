"""Every stage of the corpus pipeline on rows with nulls, repeats and clashing extra columns."""

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_odd_rows_and_empty_tables(spark, table, scratch):
    text = "the cat sat on the mat and looked at all the other cats in the house"
    rows = [(1, text, "en", "a", 1), (2, text, "en", None, None), (3, None, None, None, None), (4, "", "en", "a", 0), (None, "le chat", "fr", "b", 7)]
    for docs in (table(rows, DOCUMENTS), table([], DOCUMENTS)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs.selectExpr("*", "'x' as start", "'y' as copies", "'z' as score", "'z' as rejected", "'z' as lang_pred"), scratch)
            assert found.columns == [*docs.columns, "start", "copies", "score", "rejected", "lang_pred"]
            assert {r[-5:] for r in found.collect()} <= {("x", "y", "z", "z", "z")}
        assert corpus_pipeline.token_ids(spark, docs, scratch).where("not exact").count() == 0


def test_pipeline_keeps_one_of_the_copies_and_exact_tokens(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf0001)
    assert found.where("not exact").count() == 0
    assert 0.5 * docs.count() < found.select("doc_id").distinct().count() < docs.count()
