"""The stages of the corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# Columns besides those of a document have names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component_id string, rank int, size int"
TEXT = " ".join(random.Random(1).choices([f"word{i}" for i in range(300)], k=80))
OTHER = " ".join(random.Random(2).choices([f"word{i}" for i in range(300)], k=80))


def table(spark, texts):
    rows = [(i, text, "en", None if i % 2 else "web", 1, "own", 7, None) for i, text in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, OTHER[:200]), (2, None), (None, "")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("ids_to_send", [0, 100])
def test_one_of_each_group_stays(spark, tables, monkeypatch, ids_to_send):
    monkeypatch.setattr(corpus_pipeline, "IDS_TO_SEND", ids_to_send)
    docs = table(spark, [TEXT, None, OTHER, TEXT, "", None, TEXT + " more", "", OTHER])
    kept = corpus_pipeline.one_of_each_group(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 3, 5, 6, 8]
    assert {row.component_id for row in kept.collect()} == {"own"}


def test_documents_with_benchmark_items_go(spark, tables):
    docs = table(spark, [TEXT, None, OTHER, "", "before " + OTHER.upper() + " after"])
    kept = corpus_pipeline.without_benchmark_items(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 4]


@pytest.mark.parametrize("texts", [[], [None, "", None]])
def test_stages_take_tables_without_text(spark, tables, texts):
    for name, stage in corpus_pipeline.STAGES:
        docs = table(spark, texts)
        kept = stage(spark, docs, tables)
        assert kept.count() <= len(texts), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns, name


def test_run_applies_all_stages_in_turn(spark, tmp_path):
    """Made-up texts in two languages, with copies, noise and a benchmark item among them."""
    folder = str(tmp_path)
    words = {"en": [f"the{i}" for i in range(200)], "fr": [f"les{i}" for i in range(200)]}
    texts = [(k, " ".join(random.Random(k).choices(words["fr" if k % 2 else "en"], k=90)), "fr" if k % 2 else "en") for k in range(80)]
    item = " ".join(random.Random(999).choices(words["en"], k=30))
    texts += [(100, texts[4][1], "en"), (101, f"{texts[6][1]} {item}", "en"), (102, None, None), (103, "12 34", "en")]
    texts += [(200 + k, " ".join(random.Random(k).choices(["#!", "%%", "&*", "the1"], k=90)), "en") for k in range(20)]
    spark.createDataFrame([(k, text, lang, "web", 1) for k, text, lang in texts],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200)) for k, _, _ in texts], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {row.doc_id for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert kept.isdisjoint({100, 101, 102, 103})
    assert len(kept & set(range(80))) >= 78
