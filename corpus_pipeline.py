"""Turn a table of documents into a training corpus, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents that it
keeps, with all their columns; ``sf_dir`` is the folder with the tables
``labels`` and ``benchmark``. ``run`` writes what each stage returns to the
cluster's shared folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetspark.llm import decontamination, importance, language, minhash, mixing
from fleetspark.llm.tables import written

# As a hash table, so many ids take about 100 MB on each executor.
IDS_TO_SEND = 2_000_000


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told with certainty."""
    model = language.learn_languages(docs)
    return docs.where(language.language_of(model, F.col("text"))["reliable"])


def like_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw as many documents as are good by the share of good labels, those like good ones first.

    Without a good label there is nothing to resemble, and all stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    ratios = importance.learn_importance(docs, labels.where("quality = 1"))
    lowest = importance.lowest_selected(importance.resampled(docs, ratios, importance.expected_targets(docs, labels)))
    return docs.where(importance.importance_of(ratios, F.col("text")) + importance.gumbel() >= lowest)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id.

    Up to ``IDS_TO_SEND`` copies are sent to every executor as ids, so that no
    text moves; with more, texts and ids meet in a shuffle.
    """
    groups = written(minhash.near_duplicates(docs), "groups")
    copies = groups.where("doc_id <> component_id").select("doc_id")
    if copies.count() <= IDS_TO_SEND:
        copies = F.broadcast(copies)
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to reach its weight."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("language", in_a_known_language),
    ("quality", like_good_documents),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("mix", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
