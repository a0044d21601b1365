"""Pipeline stages decide by row, also if ids are missing or shared. All texts are made up."""

import pytest

import corpus_pipeline as pipeline
from martlake.llm.decontaminate import find_contamination
from martlake.llm.language_id import identify_language, train_language_model
from martlake.llm.secret_scan import mask_secrets
from martlake.llm.simhash import near_duplicates

LEAK = "one two three four five six seven eight nine ten eleven"
SCHEMA = "doc_id long, text string, lang string, score string, _spans int, has_letter int, text_key int"


def _table(spark, rows):
    return spark.createDataFrame([(doc, text, "en", "own", 1, 2, 3) for doc, text in rows], SCHEMA)


def _kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture
def source(spark, tmp_path):
    spark.createDataFrame([("a", LEAK), ("b", None)], "item_id string, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_one_row_of_each_group_stays(spark, source):
    rows = [(5, "red apple pie"), (5, "red apple pie"), (7, "red apple pie"), (None, "red apple pie"),
            (7, "a quite different text"), (None, "nobody names this"), (None, "nobody names this"),
            (9, None), (None, "")]
    kept = pipeline.keep_one_of_each_group(spark, _table(spark, rows), source)
    assert _kept(kept) == sorted([(5, "red apple pie"), (7, "a quite different text"),
                                  (None, "nobody names this"), (9, None)], key=str)
    assert pipeline.keep_one_of_each_group(spark, _table(spark, rows).limit(0), source).count() == 0


def test_leaks_go_whatever_their_id(spark, source):
    rows = [(1, f"see {LEAK}"), (1, "clean"), (None, LEAK), (None, "clean"), (2, None), (2, "")]
    kept = pipeline.drop_benchmark_leaks(spark, _table(spark, rows), source)
    assert _kept(kept) == sorted([(1, "clean"), (None, "clean"), (2, None), (2, "")], key=str)


def test_own_columns_keep_their_values(spark, source):
    docs = _table(spark, [(1, "some words"), (None, "password = hunter2hunter2"), (3, None), (3, "...")])
    judged = pipeline.keep_written_language(spark, docs, source)
    assert judged.columns == docs.columns
    assert {(r.doc_id, r.lang, r.score, r.has_letter) for r in judged.collect()} == {
        (1, "en", "own", 2), (None, "en", "own", 2)}
    masked = pipeline.hide_secrets(spark, docs, source).where("doc_id IS NULL").first()
    assert (masked.text, masked._spans, masked.text_key) == ("[secret]", 1, 3)


def test_short_windows_and_clashing_names(spark):
    docs = _table(spark, [(1, "x one two three y"), (2, "one two")])
    items = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")
    found = {r.doc_id: r.n_hit for r in find_contamination(docs, items, window=3).collect()}
    assert found == {1: 3, 2: 0}
    assert identify_language(docs, train_language_model(docs)).count() == 2
    assert mask_secrets(docs).columns == docs.columns


def test_documents_with_their_own_ids_stay_by_group(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = pipeline.keep_one_of_each_group(spark, docs, sf001).select("doc_id")
    least = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    assert sorted(kept.collect()) == sorted(least.collect())
