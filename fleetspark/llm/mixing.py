"""Mix sources to target weights, with a limit on how often a source repeats.

Every source should take its weight's share of the whole mix. A small source
would have to repeat too often for that, so it is clamped at ``max_epochs``
times its own size, and the words it leaves free go to the other sources in
proportion to their weights, until no source is above its limit. Documents
are then taken in whole repetitions; the fraction that is left is filled with
a seeded random part of the source's documents.

Only single numbers reach Spark's driver: source totals, thresholds and
ranks stay in tables, so there may be any number of sources, and a source may
hold any share of the documents. A null source is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetspark.llm.tables import ranked, written

PARTS = 4096


def size_in_words(text: Column) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, in order of their names with null last, the weights in turn."""
    rows = ranked(sources, F.asc_nulls_last("source"))
    turn = F.pmod("rank", F.lit(len(weights))).cast("int")
    return (rows.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .drop("rank"))


def source_targets(sources: DataFrame, max_epochs: float = 3.0,
                   total: float | None = None) -> DataFrame:
    """How many words each source gives to the mix.

    ``sources`` has columns source, source_size and weight; the result adds
    ``target``. The mix has ``total`` words, by default as many as all
    sources together. If all sources at their limit give less, that is what
    the mix gets. Sources without words, and weights that are null or not
    above 0, get 0.
    """
    weight = F.when((F.col("weight") > 0) & (F.col("source_size") > 0), F.col("weight")).otherwise(0.0)
    limit = max_epochs * F.col("source_size").cast("double")
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = (limit <= level * weight) & (weight > 0)
        row = sources.agg(F.count_if(full), F.sum(F.when(full, limit)),
                          F.sum(F.when(~full, weight))).first()
        if row[0] == clamped or not row[2]:
            break
        clamped = row[0]
        level = max(total - (row[1] or 0.0), 0.0) / row[2]
    if not row[2]:
        return sources.withColumn("target", F.when(weight > 0, limit).otherwise(0.0))
    return sources.withColumn("target", F.least(limit, level * weight))


def draw_order(seed: int) -> Column:
    """A random place in the order of documents; the same in every run."""
    return F.xxhash64("doc_id", F.lit(seed))


def draw_plan(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """For each source, the whole repetitions and where the random part ends.

    ``sized`` has doc_id, source and size. Adds to ``targets`` the columns
    ``epochs``, taken by every document, and ``last_draw``: documents whose
    ``draw_order`` is not above it are taken once more. What a source gives
    differs from its target by half a document at most. The order is cut
    into equal parts that are summed first, so that only the part in which a
    source's draw ends has to be sorted.
    """
    rate = F.col("target") / F.col("source_size")
    plans = written(targets.withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(rate)).otherwise(0).cast("long"),
        "rest": F.when(F.col("source_size") > 0,
                       F.col("target") - F.floor(rate) * F.col("source_size")).otherwise(0.0),
    }), "plans")
    part = F.shiftright("draw", 64 - PARTS.bit_length() + 1)
    drawn = sized.select(F.col("source").alias("of"), "size", draw_order(seed).alias("draw")).withColumn("part", part)
    parts = drawn.groupBy("of", "part").agg(F.sum("size").alias("part_size"))
    before = "coalesce(sum(part_size) OVER (PARTITION BY of ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    parts = parts.withColumn("before", F.expr(before))
    last = written(parts.join(plans, F.col("of").eqNullSafe(F.col("source")))
                   .where("rest > 0 AND before <= rest")
                   .groupBy("of").agg(F.max_by(F.struct("part", "before", "rest"), "part").alias("last"))
                   .select("of", "last.*"), "last-parts")
    inside = drawn.alias("d").join(last.alias("l"), F.expr("d.of <=> l.of AND d.part = l.part"))
    middle = "before + sum(size) OVER (PARTITION BY d.of ORDER BY draw) - size / 2"
    ends = (inside.select(F.col("d.of").alias("of"), "draw", "rest", F.expr(middle).alias("middle"))
            .where("middle <= rest").groupBy("of").agg(F.max("draw").alias("last_inside")))
    start = F.shiftleft(F.col("part").cast("long"), 64 - PARTS.bit_length() + 1)
    ends = (last.alias("l").join(ends.alias("e"), F.expr("l.of <=> e.of"), "left")
            .select(F.col("l.of").alias("of"), F.coalesce("last_inside", start - 1).alias("last_draw")))
    return written(plans.join(ends, F.expr("source <=> of"), "left")
                   .select("source", "source_size", "target", "epochs", "last_draw"), "draws")


def repetitions(seed: int = 0) -> Column:
    """How often the mix takes a document that is joined with its source's plan."""
    return F.col("epochs") + F.when(draw_order(seed) <= F.col("last_draw"), 1).otherwise(0)


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
             max_epochs: float = 3.0, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Measure the documents and plan the mix.

    Returns the documents' doc_id, source and size, and the plan of each
    source. An empty table gives two empty ones.
    """
    sized = written(documents.select("doc_id", "source", size_in_words(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(written(with_cycled_weights(sources, weights), "weights"), max_epochs)
    return sized, draw_plan(sized, targets, seed)


def mixed_corpus(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                 max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as the mix takes it.

    All columns stay as they are, whatever their names; ``repetition``,
    counted from 0, is added or replaced. Documents that the mix leaves out
    are absent.
    """
    _, plan = plan_mix(documents, weights, max_epochs, seed)
    plan = plan.select(F.struct("*").alias("_plan"))
    times = F.col("_plan.epochs") + F.when(draw_order(seed) <= F.col("_plan.last_draw"), 1).otherwise(0)
    rows = documents.join(plan, documents["source"].eqNullSafe(F.col("_plan.source")))
    rows = rows.withColumn("_times", times).where("_times > 0")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_times") - 1))
    return rows.withColumn("repetition", copies).drop("_plan", "_times")
