"""The ready-made runs over a folder of small tables made up for the tests: their columns, splits and marks."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from fleetspark.llm import queries

WORDS = {"en": [f"the{k}" for k in range(150)], "fr": [f"les{k}" for k in range(150)]}


def text(seed, lang):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=60)) + (" vile insult" if seed % 4 == 0 else "")


@pytest.fixture(scope="module")
def documents():
    rows = [(k, text(k, "fr" if k % 2 else "en"), "fr" if k % 2 else "en", ["a", "b", None][k % 3]) for k in range(300)]
    return rows + [(400, rows[8][1], "en", "a"), (401, None, None, "c"), (402, "", "en", "c"), (403, "½ 12", "en", "c")]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, documents[5][1])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = np.random.default_rng(1).standard_normal((60, 12)).tolist()
    vectors += [vectors[3], None, [0.0] * 12, [float("nan")] * 12]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def rows(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def part(doc_id, of):
    return zlib.crc32(str(doc_id).encode()) % of


def test_source_mix(spark, folder, documents):
    found = rows(queries.source_mix(spark, folder))
    assert len(found) == len(documents)
    for doc_id, content, _, source in documents:
        row = found[doc_id]
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", content or ""))
        assert row.source_size == sum(other["size"] for other in found.values() if other.source == source)
        assert row.target <= 3 * row.source_size and row.taken <= 3 * row["size"]
    taken = {source: sum(row.taken for row in found.values() if row.source == source) for source in "ab"}
    assert all(abs(taken[source] - next(row.target for row in found.values() if row.source == source)) < 200 for source in "ab")


def test_predictions_and_their_splits(spark, folder, documents):
    languages, toxic = rows(queries.document_languages(spark, folder)), rows(queries.toxicity_scores(spark, folder))
    assert all(languages[k].held_out == (part(k, 5) == 0) and toxic[k].held_out == (part(k, 3) == 1) for k, *_ in documents)
    assert all(row.predicted == int(row.score >= 0.7) and 0 <= row.score <= 1 for row in toxic.values())
    assert [languages[k].lang_pred for k in (401, 402, 403)] == ["und"] * 3
    unseen = [k for k in range(300) if languages[k].held_out]
    assert sum(languages[k].lang_pred == documents[k][2] for k in unseen) >= 0.95 * len(unseen)


def test_near_duplicates_and_leaks(spark, folder):
    found = rows(queries.near_duplicate_documents(spark, folder))
    assert (found[400].component_id, found[400].kept, found[8].kept, found[401].n_shingles) == (8, False, True, 0)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found.values())
    assert [row.doc_id for row in queries.benchmark_leaks(spark, folder).collect()] == [5]
    vectors = rows(queries.near_duplicate_embeddings(spark, folder), "vec_id")
    assert (vectors[60].component_id, vectors[60].n_links, vectors[60].kept, vectors[62].n_links) == (3, 1, False, 0)
    assert len(vectors) == 64


def test_text_probabilities(spark, folder, documents):
    found = rows(queries.text_probabilities(spark, folder))
    trained = sum(len((content or "").split()) + 1 for k, content, *_ in documents if part(k, 7) != 2)
    assert {row.train_tokens for row in found.values()} == {trained} and found[401].n_tokens == 1
    assert all(row.held_out == (part(row.doc_id, 7) == 2) and row.n_known <= row.n_tokens for row in found.values())


def test_resampling_draws_documents(spark, folder, documents):
    found = rows(queries.target_resampling(spark, folder))
    assert len(found) == len(documents) and all(found[k].selected for k in range(300) if k != 999)


def test_whitened_embeddings(spark, folder):
    found = queries.whitened_embeddings(spark, folder).collect()
    assert len(found) == 62 * 12 and {row.n for row in found} == {62} and max(row.identity_error for row in found) < 1e-4
    assert sum(row.explained for row in found if row.vec_id == 0) == pytest.approx(1)


def test_round_trips(spark, folder, documents):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = rows(queries.document_round_trips(spark, folder))
    for doc_id, content, *_ in documents:
        ids = library.encode(content or "")
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in (",".join(map(str, ids)), library.decode(ids) if ids else "")]
        assert [found[doc_id].n_tokens, found[doc_id].ids_sha256, found[doc_id].decoded_sha256] == [len(ids), *digests]


def test_phrases_come_by_language(spark, folder):
    # "vile insult" ends 75 English texts and a copy: too few for the report, which asks for 100.
    assert queries.document_phrases(spark, folder).count() == 0
