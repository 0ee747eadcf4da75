"""Choose documents that resemble a target text collection.

Two generative models give the chance of a text's words and word pairs,
hashed into a fixed number of places: one learned from target texts, one from
the whole raw corpus. The logarithm of their ratio is a document's
importance. Adding seeded Gumbel noise and taking the k highest sums draws k
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetspark.llm.tables import ranked, written
from fleetspark.llm.words import text_slices, word_hashes, word_ngrams

PLACES = 10_000
PATTERNS = ((0,), (0, 1))


def _places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = word_hashes(texts, symbols=True)
    found = [word_ngrams(hashes, bounds, pattern) for pattern in PATTERNS]
    places = np.concatenate([values % np.uint64(PLACES) for values, _ in found])
    return places.astype(np.int64), np.concatenate([owners for _, owners in found])


def learn_importance(documents: DataFrame, target_ids: DataFrame, max_targets: int = 20_000,
                     prior: float = 50.0) -> np.ndarray:
    """For each place, the log ratio of its frequency in target and raw text.

    The raw model counts every document. The target model counts those whose
    doc_id is in ``target_ids``, at most ``max_targets`` of them, chosen by a
    hash of their ids. To them come ``prior`` counts per place, but no
    more than six times what the targets have, spread as in
    the raw text, so that with few targets chance differences stay small and
    don't add up against long texts. Each task sends one count per place.
    """
    targets = (target_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(9)))
               .limit(max_targets).withColumn("_target", F.lit(True)))
    rows = documents.select("doc_id", "text").join(F.broadcast(targets), "doc_id", "left").select("text", "_target")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(PLACES, np.int64), np.zeros(PLACES, np.int64)
        for batch in text_slices(batches):
            places, owners = _places(batch["text"])
            raw += np.bincount(places, minlength=PLACES)
            chosen = batch["_target"].fill_null(False).to_numpy(zero_copy_only=False)
            target += np.bincount(places[chosen[owners]], minlength=PLACES)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(target[used]), pa.array(raw[used])], ["place", "target", "raw"])

    counts = (rows.mapInArrow(count, "place long, target long, raw long")
              .groupBy("place").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toArrow())
    target, raw = np.ones(PLACES), np.ones(PLACES)
    place = counts["place"].to_numpy()
    target[place] += counts["target"].to_numpy()
    raw[place] += counts["raw"].to_numpy()
    target += min(prior * PLACES, 6 * (target.sum() - PLACES)) * raw / raw.sum()
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def importance_of(ratios: np.ndarray, text: Column) -> Column:
    """A text's log importance: the sum over its words and pairs; 0 for a null or blank text."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = [np.empty(0)]
            for part in text_slices(iter([pa.record_batch([texts], ["text"])])):
                places, owners = _places(part["text"])
                sums.append(np.bincount(owners, ratios[places], part.num_rows))
            yield pa.array(np.concatenate(sums))

    return score(text)


def gumbel(seed: int = 0) -> Column:
    """Gumbel noise that depends on the document's id and the seed only."""
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(draw))


def expected_targets(documents: DataFrame, labels: DataFrame) -> int:
    """How many documents are of the target's kind, judged by those that are labelled.

    ``labels`` has doc_id and quality (1: of the target's kind). To the share
    found among labelled documents come three standard errors, so that chance
    in the labels doesn't push out documents of the kind. Without a label of 1
    there is no target, and all documents count.
    """
    labelled = (labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
                .join(documents.select("doc_id"), "doc_id", "left_semi")
                .agg(F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good")).first())
    total = documents.count()
    if not labelled["good"]:
        return total
    share = labelled["good"] / labelled["n"]
    return min(total, math.ceil(total * (share + 3 * math.sqrt(share * (1 - share) / labelled["n"]))))


def resampled(documents: DataFrame, ratios: np.ndarray, count: int, seed: int = 0) -> DataFrame:
    """Draw ``count`` documents: those with the highest importance plus noise.

    Returns doc_id, importance, draw (importance plus noise) and selected.
    Equal draws are ordered by doc_id; repeated rows are drawn each by itself.
    """
    scored = written(documents.select("doc_id", importance_of(ratios, F.col("text")).alias("importance"))
                     .withColumn("draw", F.col("importance") + gumbel(seed)), "importance")
    return ranked(scored, F.desc("draw"), F.asc("doc_id")).withColumn("selected", F.col("rank") < count).drop("rank")


def lowest_selected(selection: DataFrame) -> float:
    """The draw from which on documents are selected; infinity if none is."""
    lowest = selection.where("selected").agg(F.min("draw")).first()[0]
    return float("inf") if lowest is None else lowest
