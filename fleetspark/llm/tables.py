"""Intermediate tables, global ranks and connected groups for corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from fleetspark.session import shared_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage in a way that survives lost executors, and it tells
    Spark the table's real size, so that it broadcasts only small ones.
    """
    path = f"{shared_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ranked(frame: DataFrame, *order: Column, rank: str = "rank") -> DataFrame:
    """Add each row's rank, from 0, in a global order.

    The rows stay in the partitions of a distributed sort; only the number of
    rows of each partition comes to the driver.
    """
    place = "_place"
    rows = written(frame.orderBy(*order).withColumn(place, F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(place, 33)
    counts = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    before, offsets = 0, []
    for row in counts:
        offsets.append((row["part"], before - (row["part"] << 33)))
        before += row["count"]
    shifts = frame.sparkSession.createDataFrame(offsets, "_part long, _shift long")
    return (rows.join(F.broadcast(shifts), part == F.col("_part"))
            .withColumn(rank, F.col(place) + F.col("_shift"))
            .drop(place, "_part", "_shift"))


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id, group.

    ``links`` has columns a and b. Every pass points ids at smaller ones of
    their neighbourhood, first from the larger side and then from the
    smaller, until nothing changes; the number of passes grows with the
    logarithm of the longest chain. Ids with very many links are safe, as
    smallest neighbours are combined before rows move.
    """
    edges = written(_ordered(links.select("a", "b")), "links")
    state = _digest(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
        least = least.select("id", F.least("id", "low").alias("low"))
        larger = both.join(least, both["a"] == least["id"]).where("b > a")
        edges = _ordered(larger.select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, edges["a"] == lowest["id"])
        edges = written(_ordered(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select(F.col("id").alias("a"), F.col("low").alias("b")))), "links")
        state, before = _digest(edges), state
        if state == before:
            break
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
    return members.union(edges.select(F.col("b").alias("id"), F.col("b").alias("group"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger id to its smaller one."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _digest(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1] or 0
