"""Ready-made runs of the corpus operators over the tables of a folder.

Each function takes a session and a folder that holds one ``<table>.parquet``
per table, and returns one row per document, vector or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetspark.llm import (decontamination, embeddings, importance, language, minhash, mixing, ngram_model,
                            phrases, piece_encoding, token_counts, toxicity, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(of: int) -> Column:
    """A document's part of several equal ones, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sized, plan = mixing.plan_mix(_table(spark, folder, "documents"))
    plan = plan.withColumnRenamed("source", "of")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * mixing.repetitions()).alias("taken"), "source"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = _table(spark, folder, "documents")
    held_out = _part(5) == 0
    model = language.learn_languages(documents.where(~held_out))
    answer = language.language_of(model, F.col("text")).alias("answer")
    return (documents.select("doc_id", held_out.alias("held_out"), answer)
            .select("doc_id", "held_out", F.col("answer.lang").alias("lang_pred"), "answer.score", "answer.reliable"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their shingles."""
    found = minhash.near_duplicates(_table(spark, folder, "documents"), min_percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    documents = _table(spark, folder, "documents")
    held_out = _part(3) == 1
    model = toxicity.learn_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    scores = documents.select("doc_id", held_out.alias("held_out"),
                              toxicity.toxicity_of(model, F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more."""
    found = embeddings.similar_embeddings(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _piece_model(path: str | None) -> str:
    """The path of a SentencePiece model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The number of tokens of every document under the scores of a SentencePiece model file."""
    counted = token_counts.token_count(token_counts.read_vocabulary(_piece_model(vocabulary)), F.col("text"))
    return _table(spark, folder, "documents").select("doc_id", counted.alias("n_tokens"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of three words in a row, learnt from six sevenths of them."""
    held_out = _part(7) == 2
    documents = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    scores = ngram_model.score_texts(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much they resemble those labelled as good."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    ratios = importance.learn_importance(documents, labels.where("quality = 1"))
    return importance.resampled(documents, ratios, importance.expected_targets(documents, labels))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return phrases.collocations(_table(spark, folder, "documents"), min_count=100, best=2000)


def document_round_trips(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    Equal digests on two clusters or library versions show that both encode alike.
    """
    pieces = piece_encoding.read_pieces(_piece_model(vocabulary))
    trip = piece_encoding.round_trip(pieces, F.col("text")).alias("trip")
    return _table(spark, folder, "documents").select("doc_id", trip).select(
        "doc_id", F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("trip.text", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its table's 32 main components, from 64ths of its entries above a common base."""
    usable = F.expr("forall(embedding, c -> c IS NOT NULL AND abs(c) < double('Infinity'))")
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whitening.whitened(_table(spark, folder, "embeddings").where(usable).select("vec_id", fixed.alias("vector")))
