"""The stages of the corpus pipeline on small made-up rows with missing and shared ids."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"
LONG = " ".join(f"word{i}" for i in range(60))


def texts(df):
    return sorted(r.text for r in df.collect())


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_rows_without_an_id_or_with_a_shared_one_are_told_apart(spark, stage):
    rows = [(None, "clean text without any id", "en", "a"), (None, LONG + "  ", "en", "a"), (2, LONG, "en", "a"),
            (3, "one text of a shared id", "en", "a"), (3, "quite another text under it", "en", "a"), (5, LONG, "en", "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, "")
    kept = [t for t in texts(found) if not t.startswith("word0")]
    assert kept == sorted(r[1] for r in rows if not r[1].startswith("word0"))
    assert found.count() == 4 and found.columns == docs.columns


def test_the_mix_uses_each_row_by_itself(spark):
    rows = [(None, "one two three", "en", "a"), (1, "four five six", "en", "a"), (1, "seven eight nine", "en", "a")]
    assert texts(corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), "")) == sorted(r[1] for r in rows)


def test_columns_named_like_helpers_do_not_matter(spark):
    rows = [(i, t, "en", "a", 1, 1, 1) for i, t in enumerate([LONG, LONG + " ", "one two three"])]
    docs = spark.createDataFrame(rows, SCHEMA + ", row_key int, copies int, use int")
    assert corpus_pipeline.drop_copies(spark, docs, "").count() == 2
    assert corpus_pipeline.mix(spark, docs, "").columns == docs.columns


def test_every_stage_takes_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_texts_stay_when_no_document_names_its_language(spark):
    rows = [(1, "some text", None, "a"), (None, "\u6f22\u5b57", None, "a"), (3, "123 !", None, "a"), (4, None, None, "a")]
    found = corpus_pipeline.keep_identified(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {(r.doc_id, r.lang) for r in found} == {(1, None), (None, None)}
