"""Find near-duplicate embeddings by their cosine.

Normalised vectors are projected on random Gaussian directions and the
projections are cut into steps. Vectors that share all steps of a table meet
in a bucket, and several tables make it likely that close vectors meet at
least once. Inside a bucket every pair is compared exactly. With more vectors
there are more directions, so that a vector meets about as many unrelated ones
as before, and more tables, so that close ones still meet.

Equal vectors are one class from the start. A bucket that is too large for
one task is cut into blocks, and each pair of blocks is compared in a task of
its own. Tasks return counts and the links of a spanning forest, never all
pairs: a pair that meets in several tables is counted in the first one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetspark.llm.tables import connected_groups, written
from fleetspark.llm.words import mixed

STEP = 2.0
UNRELATED = 32
MISSED = 0.01
BLOCK = 2048


def _same_step(cosine: float) -> float:
    """The chance that two unit vectors fall into the same step of one direction."""
    steps = STEP / math.sqrt(2 - 2 * cosine)
    within = math.erf(steps / math.sqrt(2))
    return within - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps * steps / 2))


@dataclass(frozen=True)
class Buckets:
    """How many tables there are, and by how many directions each deals the vectors."""

    tables: int
    directions: int

    @classmethod
    def for_rows(cls, rows: int, min_cosine: float) -> Buckets:
        """A vector shares a bucket of a table with ``UNRELATED`` others at right angles to it, or fewer.

        All tables together miss a link at ``min_cosine`` with a chance of ``MISSED``.
        """
        directions = max(1, math.ceil(math.log(max(rows, 1) / UNRELATED) / -math.log(_same_step(0.0))))
        met = _same_step(min(max(min_cosine, 0.0), 1 - 1e-9)) ** directions
        return cls(max(1, math.ceil(math.log(MISSED) / math.log1p(-met))), directions)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket key per table for each row of unit vectors of equal length."""
        random = np.random.default_rng(vectors.shape[1])
        count = self.tables * self.directions
        directions = random.standard_normal((vectors.shape[1], count))
        steps = np.floor(vectors @ directions / STEP + random.random(count))
        steps = steps.astype(np.int64).view(np.uint64).reshape(-1, self.tables, self.directions)
        keys = np.arange(self.tables, dtype=np.uint64)[None, :] + np.uint64(vectors.shape[1] << 16)
        for k in range(self.directions):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, k])
        return keys

    def add_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros((batch.num_rows, self.tables), np.int64)
            for at, vectors in _units(batch["vector"]):
                keys[at] = self.keys(vectors).view(np.int64)
            ends = np.arange(batch.num_rows + 1) * self.tables
            keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], [*batch.schema.names, "keys"])


def _units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors, for each length of vectors that occurs."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(rows.value_lengths())
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        vectors = np.asarray(rows.take(pa.array(at)).flatten(), np.float64).reshape(len(at), length)
        yield at, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_embeddings(embeddings: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Count each vector's links and group linked vectors.

    ``embeddings`` has vec_id, which must be unique, and embedding. Vectors
    whose cosine is at least ``min_cosine`` are linked if they meet in a
    bucket. Returns one row for each vector: vec_id, n_links (other vectors
    linked directly) and component_id (the smallest vec_id that links lead
    to, its own included). Vectors that are null, empty or zero, or that hold
    null or non-finite components, are linked with nothing, and so are
    vectors of different lengths.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.coalesce(F.expr(
        "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)"), F.lit(False))
    marks = {"mark_a": F.xxhash64("vector"), "mark_b": F.xxhash64(F.lit(1), "vector")}
    rows = rows.withColumn("vector", F.when(usable, F.col("vector"))).withColumns(marks)
    same = ["mark_a", "mark_b"]
    classes = (rows.where("vector IS NOT NULL").groupBy(same)
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.min_by("vector", "vec_id").alias("vector")))
    size = embeddings.count()
    buckets = Buckets.for_rows(size, min_cosine)
    keyed = written(classes.mapInArrow(
        buckets.add_keys, "mark_a long, mark_b long, id long, n long, vector array<double>, keys array<long>"), "embeddings")
    found = written(_compared(keyed, min_cosine, size * buckets.tables), "embedding-links")
    groups = connected_groups(found.where("b IS NOT NULL"))
    counts = found.groupBy(F.col("a").alias("of")).agg(F.sum("n").alias("others"))
    classes = (keyed.select(*same, "id", "n").join(counts, F.col("id") == F.col("of"), "left")
               .join(groups.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left")
               .select(*same, (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
                       F.coalesce("group", "id").alias("first")))
    return (rows.select("vec_id", "vector", *same).join(classes, same, "left")
            .select("vec_id", F.when(F.col("vector").isNotNull(), F.col("links")).otherwise(0).alias("n_links"),
                    F.when(F.col("vector").isNotNull(), F.col("first")).otherwise(F.col("vec_id")).alias("component_id")))


def _compared(keyed: DataFrame, min_cosine: float, places: int) -> DataFrame:
    """Per bucket: (a, null, vectors linked with a), and forest links (a, b, 0).

    Most buckets are small, so many go to one task together; ``places`` is the
    number of rows that all buckets have.
    """
    rows = keyed.select("id", F.posexplode("keys").alias("table", "key"))
    crowded = (rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
               .select("key", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    rows = (rows.join(crowded, "key")
            .withColumn("block", F.expr("pmod(xxhash64(id), blocks)").cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    together = F.pmod("key", F.lit(places // BLOCK + 1))
    rows = rows.withColumn("task", F.when(F.col("blocks") == 1, together).otherwise(F.xxhash64("key", "low", "high")))
    members = rows.join(keyed.select("id", "n", "vector", "keys"), "id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sizes, blocks, buckets, low, high, number = (
            table[name].to_numpy() for name in ("id", "n", "block", "key", "low", "high", "table"))
        keys = np.asarray(table["keys"].combine_chunks().flatten()).reshape(len(ids), -1)
        units = {int(row): unit for at, found in _units(table["vector"]) for row, unit in zip(at, found)}
        order = np.lexsort((high, low, buckets))
        changes = (np.diff(buckets[order]) != 0) | (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)
        found_a, found_b, found_n = [], [], []
        for at in np.split(order, np.flatnonzero(changes) + 1):
            vectors = np.stack([units[int(row)] for row in at])
            linked = vectors @ vectors.T >= min_cosine
            if low[at[0]] != high[at[0]]:
                linked &= blocks[at][:, None] != blocks[at]
            np.fill_diagonal(linked, False)
            one, other = np.nonzero(linked)
            if not len(one):
                continue
            links = np.array(list(_forest(linked)))
            for earlier in range(number[at[0]]):
                new = keys[at[one], earlier] != keys[at[other], earlier]
                one, other = one[new], other[new]
            counts = np.bincount(one, sizes[at[other]], len(at)).astype(np.int64)
            some = np.flatnonzero(counts)
            found_a += [ids[at[some]], ids[at[links[:, 0]]]]
            found_b += [None] * len(some) + ids[at[links[:, 1]]].tolist()
            found_n += [counts[some], np.zeros(len(links), np.int64)]
        nothing = [np.empty(0, np.int64)]
        return pa.table({"a": np.concatenate(found_a or nothing), "b": pa.array(found_b, pa.int64()),
                         "n": np.concatenate(found_n or nothing)})

    return members.groupBy("task").applyInArrow(compare, "a long, b long, n long")


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the same rows as all links of the matrix."""
    waiting = linked.any(axis=1)
    for seed in np.flatnonzero(waiting):
        reached = [seed] if waiting[seed] else []
        waiting[seed] = False
        while reached:
            k = reached.pop()
            near = np.flatnonzero(linked[k] & waiting)
            waiting[near] = False
            reached.extend(near)
            yield from ((k, other) for other in near)
