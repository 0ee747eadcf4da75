"""Encoding and decoding against the tokenizer's own library, on texts made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from fleetspark.llm import piece_encoding
from fleetspark.llm.piece_encoding import PieceDecoder, PieceEncoder, PieceVocabulary, decoded, encode_texts, encoded, round_trip

ODD = ["", " ", "  ", "▁x", "\n", "a\n\nb", " \x00é漢🙂", "x" * 3000, "ab" * 2000, "▁▁", "<s> </s> <unk> <0x0A>",
       "🙂" * 50, "   \n  \t x   ", "Hello  world, hello", "trailing "]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_same_ids_and_texts_as_the_library(path, monkeypatch):
    monkeypatch.setattr(piece_encoding, "SLICE_BYTES", 5000)
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 500)
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.read_pieces(path)
    chance = np.random.default_rng(0)
    letters = list("aeiounrstlhdc '▁ \n.,éñ漢")
    texts = ODD + ["".join(chance.choice(letters, size=chance.integers(1, 60))) for _ in range(3000)]
    ids = encode_texts(PieceEncoder(vocabulary), pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    decoder = PieceDecoder(vocabulary)
    assert decoder.texts_of(ids).to_pylist() == [library.decode(row) for row in ids.to_pylist()]
    rows = [chance.integers(0, 32_000 if k % 2 else 300, size=8).tolist() for k in range(3000)]
    assert decoder.texts_of(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [library.decode(row) for row in rows]


def test_joins_by_score_and_then_from_the_left():
    """Against the joins made one by one, with equal and rising scores."""
    pieces = ["a", "b", "ab", "ba", "aa", "aab", "bab", "abab", "baa", "▁", "▁a", "▁ab"]
    for seed in range(20):
        chance = np.random.default_rng(seed)
        scores = [float(x) for x in chance.integers(-4, 0, len(pieces))]
        vocabulary = PieceVocabulary((*(f"<{k}>" for k in range(256)), *pieces), (0.0,) * 256 + tuple(scores),
                                     tuple(range(256)), (), -1)
        encoder, score = PieceEncoder(vocabulary), dict(zip(pieces, scores))
        for _ in range(200):
            text = "▁" + "".join(chance.choice(["a", "b", "c"], size=9, p=[0.5, 0.45, 0.05]))
            symbols = list(text)
            while joins := [(-score[a + b], k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in score]:
                k = min(joins)[1]
                symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
            expected = [256 + pieces.index(s) if s in score else ord(s) for s in symbols]
            assert np.frombuffer(encoder.ids_of(text), np.int32).tolist() == expected, (text, score)


def test_columns(spark, path):
    vocabulary = piece_encoding.read_pieces(path)
    texts = spark.createDataFrame([(k, text) for k, text in enumerate([None, "", "Hello  you", "Hello  you"])], "k long, text string")
    rows = texts.select("k", encoded(vocabulary, texts["text"]).alias("ids"))
    rows = rows.select("k", "ids", decoded(vocabulary, rows["ids"]).alias("text")).orderBy("k").collect()
    trips = texts.select("k", round_trip(vocabulary, texts["text"]).alias("trip")).orderBy("k").collect()
    assert [(row.trip.ids, row.trip.text) for row in trips] == [(row.ids, row.text) for row in rows]
    assert [row.text for row in rows] == ["", "", "Hello  you", "Hello  you"]
    assert rows[0].ids == rows[1].ids == [] and rows[2].ids == rows[3].ids
    assert texts.limit(0).select(encoded(vocabulary, texts["text"])).count() == 0
