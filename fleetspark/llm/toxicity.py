"""Score texts for toxicity with FTRL-proximal logistic regression.

Features are the words of a text, pairs of neighbours and pairs that skip a
word, hashed into a fixed number of places; a feature counts once per text.
FTRL-proximal gives every place its own learning rate and, through its L1
term, an exact zero to places that don't help, so that the trained weights
are a small table that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetspark.llm.tables import written
from fleetspark.llm.words import text_slices, word_hashes, word_ngrams

BITS = 20
PATTERNS = ((0,), (0, 1), (0, 2))


@dataclass(frozen=True)
class ToxicityModel:
    """The places with a weight, in order, their weights, and the constant term."""

    places: np.ndarray
    weights: np.ndarray
    constant: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of texts: their places and the number of the text of each."""
    hashes, bounds = word_hashes(texts, symbols=True)
    found = [word_ngrams(hashes, bounds, pattern) for pattern in PATTERNS]
    places = np.concatenate([values >> np.uint64(64 - BITS) for values, _ in found])
    return places.astype(np.int64), np.concatenate([owners for _, owners in found])


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = 12_000,
                   max_features: int = 12_000 * 4096, epochs: int = 4) -> ToxicityModel:
    """Train on a bounded sample of labelled documents.

    ``documents`` has doc_id and text, ``labels`` has doc_id and toxic; null
    labels are left out. At most ``max_documents`` labelled documents are
    used, chosen by a hash of their ids, and fewer if they have more than
    ``max_features`` places together, so that training takes bounded memory.
    Each text is used whole, as its label may rest on any part of it.
    """
    key = F.xxhash64("doc_id", F.lit(5))
    sample = (labels.where(F.col("toxic").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(key, "toxic").limit(max_documents))
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "toxic", "text"))

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            places, owners = features(batch["text"])
            once = np.unique(owners << BITS | places)
            cuts = np.searchsorted(once >> BITS, np.arange(1, batch.num_rows))
            each = np.split(once & ((1 << BITS) - 1), cuts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array(each, pa.list_(pa.int32()))], ["doc_id", "toxic", "places"])

    found = written(rows.mapInArrow(places_of, "doc_id long, toxic int, places array<int>"), "features")
    sizes = found.select(key.alias("key"), F.size("places").alias("size")).orderBy("key").toArrow()
    beyond = np.flatnonzero(np.cumsum(sizes["size"].to_numpy().astype(np.int64)) > max_features)
    if len(beyond):
        found = found.where(key < sizes["key"][int(beyond[0])].as_py())
    found = (found.toArrow()
             .sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks())
    return _train([np.asarray(p.values) for p in found["places"]], found["toxic"].to_numpy(), epochs)


def _train(places: list[np.ndarray], toxic: np.ndarray, epochs: int, alpha: float = 4.0,
           beta: float = 1.0, l1: float = 8.0, l2: float = 0.1) -> ToxicityModel:
    gradients, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)
    constant = np.zeros(2)

    def weights_at(p: np.ndarray) -> np.ndarray:
        z = gradients[p]
        rate = (beta + np.sqrt(squares[p])) / alpha + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def constant_term() -> float:
        return -constant[0] * alpha / (beta + np.sqrt(constant[1]))

    random = np.random.default_rng(1)
    for _ in range(epochs):
        for k in random.permutation(len(places)):
            p = places[k]
            weights = weights_at(p)
            error = _chance(weights.sum() + constant_term()) - toxic[k]
            square = error * error
            step = (np.sqrt(squares[p] + square) - np.sqrt(squares[p])) / alpha
            gradients[p] += error - step * weights
            squares[p] += square
            step = (np.sqrt(constant[1] + square) - np.sqrt(constant[1])) / alpha
            constant += error - step * constant_term(), square
    weights = weights_at(np.arange(1 << BITS))
    used = np.flatnonzero(weights)
    return ToxicityModel(used, weights[used], float(constant_term()))


def _chance(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -60, 60)))


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is toxic. A null or empty text gets the model's base chance."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << BITS)
        weights[model.places] = model.weights
        for texts in batches:
            parts = [_scores(part["text"], weights, model.constant)
                     for part in text_slices(iter([pa.record_batch([texts], ["text"])]))]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score(text)


def _scores(texts: pa.Array, weights: np.ndarray, constant: float) -> np.ndarray:
    places, owners = features(texts)
    weighty = weights[places] != 0
    once = np.unique(owners[weighty] << BITS | places[weighty])
    return _chance(constant + np.bincount(once >> BITS, weights[once & ((1 << BITS) - 1)], len(texts)))
