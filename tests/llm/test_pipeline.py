import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, data_dir, table):
    folder = os.path.join(data_dir, table)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        assert kept * 0.5 < docs.count() <= kept, name
        kept = docs.count()
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.selectExpr("coalesce(doc_id, 9223372036854775807)").distinct().count()


def test_one_document_of_each_group_stays_under_null_and_repeated_ids(spark, small):
    # Made-up texts: five unrelated ones under null ids, five under one repeated id, each with a near copy.
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcdefghij"]
    rows = [(None if k < 5 else 7, text + end) for k, text in enumerate(texts) for end in ("", " more")]
    docs = spark.createDataFrame(rows + [(None, texts[0]), (3, texts[1]), (None, ""), (None, "")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small).collect()
    assert sorted(r.text.removesuffix(" more") for r in kept) == ["", "", *texts]
    assert [r.doc_id for r in kept if r.text.startswith("b0")] == [3]


def test_empty_documents(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0


def test_other_columns_pass_unchanged_whatever_their_names(spark, small):
    # Made-up columns named like those that the stages use themselves.
    names = ["later_copy", "_key", "_group", "_shingles", "row", "others", "score", "digest", "_runs"]
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr("*", *(f"concat('{n}', doc_id) AS {n}" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, small), "test")
    assert docs.count() and docs.where(" OR ".join(f"{n} <> concat('{n}', doc_id)" for n in names)).count() == 0
