"""Find near-duplicate documents by their five-word shingles.

A document's set of shingles is reduced to a sketch. In each round every
shingle falls into one random coordinate; rounds go on until all coordinates
are filled, and later rounds fill the last ones for sure, so that small sets
get whole sketches too and estimates stay concentrated. Documents that agree
on a band of coordinates are candidates, and candidates are compared on their
full sets.

Documents with the same set are one class from the start, so thousands of
copies cost as much as one document. Candidates meet in groups; a group that
is too large for one task is cut into blocks, and each pair of blocks is
compared in a task of its own. Inside a task a document is only compared with
those not yet connected, and what leaves it are the links of a spanning
forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetspark.llm.tables import connected_groups, written
from fleetspark.llm.words import mixed, salted, text_slices, word_hashes

WORDS = 5
BANDS, ROWS = 32, 7
UNFILLED = np.uint64(2**64 - 1)
TASK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes.

    A text with fewer than five words has its whole word sequence as its
    only shingle; a null or blank text has none.
    """
    hashes, bounds = word_hashes(texts)
    sets = []
    count = max(len(hashes) - WORDS + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for k in range(WORDS):
        rolled += salted(hashes[k:k + count], k)
    rolled = mixed(rolled)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= WORDS:
            sets.append(np.unique(rolled[first:last - WORDS + 1]))
        else:
            parts = [salted(hashes[first + k:first + k + 1], k) for k in range(last - first)]
            whole = np.sum(parts, axis=0, dtype=np.uint64) + np.uint64(last - first)
            sets.append(mixed(whole) if parts else np.empty(0, np.uint64))
    return sets


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set; sets must not be empty."""
    result = np.full((len(sets), size), UNFILLED)
    flat = result.reshape(-1)
    members = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(members):
            break
        draws = salted(members, turn)
        place = ((draws >> np.uint64(48)) * np.uint64(size) >> np.uint64(16)).astype(np.int64)
        if turn >= size:
            place[:] = turn - size
        np.minimum.at(flat, owners * size + place,
                      np.uint64(turn << 48) | draws & np.uint64((1 << 48) - 1))
        open_sets = (result == UNFILLED).any(axis=1)
        still = open_sets[owners]
        members, owners = members[still], owners[still]
    return result


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    rows = sketches(sets, BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(ROWS):
        total = mixed(total ^ rows[:, :, k])
    return total


def _sketch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch["text"])
        sizes = np.array([len(s) for s in sets])
        filled = np.flatnonzero(sizes)
        marks = [np.array([salted(s, 100 + k).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                 for k in range(2)]
        bands = _bands([sets[k] for k in filled]).view(np.int64).reshape(-1)
        ends = np.concatenate([[0], np.cumsum(sizes > 0)]) * BANDS
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes), *map(pa.array, marks),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands))],
            ["doc_id", "n_shingles", "mark_a", "mark_b", "bands"])


def near_duplicates(documents: DataFrame, min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Two documents are linked if the size of their sets' intersection is at
    least ``min_percent`` percent of their union's. Returns one row for each
    document: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to, its own included). Documents without words are linked
    with nothing. ``doc_id`` must be unique.
    """
    found = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketch_documents, "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>"), "sketches")
    same_set = ["n_shingles", "mark_a", "mark_b"]
    classes = written(found.where("n_shingles > 0").groupBy(same_set)
                      .agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")), "classes")
    links = _verified(documents, _candidates(classes), min_percent)
    groups = connected_groups(links)
    leaders = (classes.join(groups, F.col("first") == F.col("id"), "left")
               .select(*same_set, F.coalesce("group", "first").alias("leader")))
    return (found.join(leaders, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("component_id")))


def _candidates(classes: DataFrame) -> DataFrame:
    """Groups of classes that share bands: id, group and n_shingles."""
    banded = classes.select("first", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("first").alias("head"), F.count("*").alias("n")).where("n > 1")
    pairs = (banded.join(heads, "band").where("first <> head")
             .select(F.col("head").alias("a"), F.col("first").alias("b")))
    groups = connected_groups(pairs)
    return written(groups.join(classes.select(F.col("first").alias("id"), "n_shingles"), "id"), "candidates")


def _verified(documents: DataFrame, candidates: DataFrame, min_percent: int) -> DataFrame:
    """Links between candidates that full sets confirm, as columns a and b."""
    total = candidates.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = candidates.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("blocks"))
    placed = candidates.join(blocks, "group").withColumn("block", F.expr("pmod(xxhash64(id), blocks)").cast("int"))
    placed = written(placed.select(
        "id", "group", "blocks", "block",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(total // TASK_SHINGLES + 1)))
        .otherwise(F.col("group")).alias("task")), "placed")
    others = F.expr("CASE WHEN blocks = 1 THEN array(-1) ELSE filter(sequence(0, blocks - 1), x -> x <> block) END")
    texts = (documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(placed, "id")
             .withColumn("other", F.explode(others)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        groups, ids = table["group"].to_numpy(), table["id"].to_numpy()
        sets = [s for part in text_slices(table.select(["text"]).to_batches()) for s in shingle_sets(part["text"])]
        order = np.argsort(groups, kind="stable")
        found = [(ids[a], ids[b]) for members in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
                 for a, b in forest(sets, members, min_percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (texts.groupBy("task", F.expr("if(blocks = 1, -1, least(block, other))").alias("low"),
                          F.expr("if(blocks = 1, -1, greatest(block, other))").alias("high"))
            .applyInArrow(compare, "a long, b long"))


def forest(sets: list[np.ndarray], members: np.ndarray, min_percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same members as all links between them would."""
    sizes = np.array([len(sets[k]) for k in members])
    names, shingles = np.unique(np.concatenate([sets[k] for k in members]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    in_this = np.zeros(len(names), bool)
    waiting = np.ones(len(members), bool)
    for seed in range(len(members)):
        reached = [seed] if waiting[seed] else []
        waiting[seed] = False
        while reached and waiting.any():
            k = reached.pop()
            own = shingles[starts[k]:starts[k] + sizes[k]]
            in_this[own] = True
            shared = np.add.reduceat(in_this[shingles], starts, dtype=np.int64)
            in_this[own] = False
            linked = np.flatnonzero(waiting & (100 * shared >= min_percent * (sizes[k] + sizes - shared)))
            waiting[linked] = False
            reached.extend(linked)
            for other in linked:
                yield members[k], members[other]
