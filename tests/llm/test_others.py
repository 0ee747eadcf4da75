"""Embeddings, token counts and preference pairs on rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from fleetspark.llm import embeddings, preferences, token_counts
from fleetspark.llm.elias_fano import EliasFano


def test_links_between_embeddings_equal_all_pairs(spark):
    chance = np.random.default_rng(3)
    centres = chance.standard_normal((30, 24))
    vectors = [centres[k % 30] + 0.03 * chance.standard_normal(24) for k in range(150)] + [centres[0]] * 4
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)] + [(900 + k, v) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {row.vec_id: row for row in embeddings.similar_embeddings(table).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    true = linked.sum(axis=1) - 1
    counted = np.array([found[k].n_links for k in range(len(vectors))])
    assert (counted <= true).all() and counted.sum() >= 0.95 * true.sum()
    assert all(found[k].component_id == np.flatnonzero(linked[k])[0] for k in range(len(vectors)))
    assert [found[900 + k].n_links for k in range(7)] == [0, 0, 0, 0, 0, 1, 1]
    assert [found[900 + k].component_id for k in range(7)] == [900, 901, 902, 903, 904, 905, 905]
    assert embeddings.similar_embeddings(table.limit(0)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    chance = np.random.default_rng(4)
    vectors = chance.standard_normal(24) + 0.02 * chance.standard_normal((90, 24))
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    found = embeddings.similar_embeddings(spark.createDataFrame(
        [(k, [float(x) for x in v]) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert {(row.n_links, row.component_id) for row in found} == {(89, 0)}


def test_share_of_compared_pairs_falls_with_more_vectors():
    """Random vectors share buckets ever more rarely, and close ones still meet."""
    chance, shares = np.random.default_rng(5), []
    for rows in (1000, 4000, 16_000):
        vectors = chance.standard_normal((rows, 64))
        other = vectors + 0.32 * chance.standard_normal((rows, 64))
        vectors, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (vectors, other))
        buckets = embeddings.Buckets.for_rows(rows, 0.95)
        keys, others = buckets.keys(vectors), buckets.keys(other)
        close = (vectors * other).sum(axis=1) >= 0.95
        assert (keys == others).any(axis=1)[close].mean() >= 0.98
        shares.append(sum((np.unique(column, return_counts=True)[1] ** 2).sum() - rows for column in keys.T) / rows**2)
    assert shares[0] > 2 * shares[1] > 4 * shares[2]


def test_elias_fano_round_trip(tmp_path):
    for top in (10, 10**6, 2**60):
        values = np.unique(np.random.default_rng(1).integers(0, top, 150_000)).astype(np.uint64)
        level = EliasFano(values, str(tmp_path), f"level-{top}")
        assert (level.at(np.arange(len(values))) == values).all()
        wanted = np.unique(np.concatenate([values[::3], values[::5] + np.uint64(1)]))
        places = level.find(wanted)
        assert ((places >= 0) == np.isin(wanted, values)).all() and (values[places[places >= 0]] == wanted[places >= 0]).all()


def test_token_counts_equal_the_tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece
    from tokenizers import Tokenizer, models, normalizers

    path = os.path.join(folder, "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    tokenizer = Tokenizer(models.Unigram(
        [(pieces.id_to_piece(k), pieces.get_score(k)) for k in range(pieces.get_piece_size())], unk_id=0, byte_fallback=True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    counter = token_counts.TokenCounter(token_counts.read_vocabulary(path))
    for text in ["Hello  world", " leading", "line\nend \n\n x", "emoji 🙂 and 漢字", "a" * 500, "é", "tab\there", " "]:
        assert counter.count(text) == len(tokenizer.encode(text).ids), text
    assert counter.count(None) == counter.count("") == 0


def test_preference_pairs(spark):
    schema = "conv_id long, turn long, role string, text string"
    shared = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more")]
    chosen = spark.createDataFrame(shared + [(1, 2, "user", "more"), (1, 3, "assistant", "good"), (2, 0, "user", "only"),
                                             (3, None, None, None), (None, 0, "user", "lost")], schema)
    rejected = spark.createDataFrame(shared + [(1, 3, "assistant", "bad"), (1, 4, "user", "why"), (3, None, None, None)], schema)
    rows = {row.conv_id: row for row in preferences.preference_pairs(chosen, rejected).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].n_prompt_turns == 3
    assert rows[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nmore<|end|>\n"
    assert rows[1].chosen == "<|assistant|>\ngood<|end|>\n"
    assert [(s.text, s.learned) for s in rows[1].rejected_segments] == [
        ("<|assistant|>\nbad<|end|>\n", True), ("<|user|>\nwhy<|end|>\n", False)]
    assert (rows[2].n_prompt_turns, rows[2].rejected) == (0, "")
    assert (rows[3].n_prompt_turns, rows[3].chosen, rows[3].rejected) == (1, "", "")
    assert preferences.preference_pairs(chosen.limit(0), rejected.limit(0)).count() == 0
