"""Tell the language of texts by how well known text compresses them.

For each language a sample of its texts serves as a raw-content Zstandard
dictionary. A text is compressed once with every dictionary; the language
whose dictionary makes it smallest is the answer. A narrow margin over the
second smallest means that the answer isn't reliable.

Texts are cut into blocks that are compressed on their own, so that a
dictionary counts as much at the end of a long text as at its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F

UNKNOWN = "und"
RESULT = "lang string, score double, reliable boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Sample text by language, and how to use it."""

    samples: dict[str, bytes]
    level: int = 6
    block_chars: int = 4000
    min_margin: float = 0.004


def learn_languages(documents: DataFrame, pieces: int = 64, piece_chars: int = 1000,
                    max_bytes: int = 32 << 20) -> LanguageModel:
    """Take a bounded sample of every language's texts.

    ``documents`` has text and lang; rows in which either is null, and texts
    without a letter, teach nothing. Each language gives at most ``pieces``
    texts of ``piece_chars`` characters, chosen by a hash of the text, so
    that copies count once. All samples together keep within ``max_bytes``,
    shared evenly. With very many languages each gives fewer texts, and every
    language gives one before any gives a second.
    """
    usable = (documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", "text", F.xxhash64("text").alias("key")))
    pieces_of = (usable.groupBy("lang", F.pmod("key", F.lit(pieces))).agg(F.min("key").alias("key"))
                 .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("key"))))
    chosen = pieces_of.groupBy("key").agg(F.min("nth").alias("nth")).orderBy("nth", "key").limit(max_bytes // 256)
    keys = [row["key"] for row in chosen.collect()]
    if not keys:
        return LanguageModel({})
    rows = (usable.where(F.col("key").isin(keys))
            .groupBy("lang", "key").agg(F.min(F.substring("text", 1, piece_chars)).alias("piece"))
            .orderBy("lang", "key").collect())
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["piece"].lower())
    share = max_bytes // len(texts)
    return LanguageModel({lang: " ".join(parts).encode()[:share] for lang, parts in texts.items()})


def language_of(model: LanguageModel, text: Column) -> Column:
    """The language of a text as a struct of lang, score and reliable.

    ``lang`` is a language of the model, or ``und`` for a null text and for
    one without a letter. ``score`` lies between 0 and 1 and rises with the
    margin over the second best language. Equal sizes go to the language
    whose name comes first, with the score of a tie.
    """
    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = sorted(model.samples)
        compressors = [_compressor(model.samples[lang], model.level) for lang in languages]
        for texts in batches:
            yield _answers([_judge(text.as_py(), languages, compressors, model) for text in texts])

    return predict(text)


def _compressor(sample: bytes, level: int) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False)


def _judge(text: str | None, languages: list[str], compressors: list, model: LanguageModel
           ) -> tuple[str, float, bool]:
    if not text or not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    text = text.lower()
    blocks = [text[k:k + model.block_chars].encode() for k in range(0, len(text), model.block_chars)]
    sizes = np.array([sum(len(c.compress(block)) for block in blocks) for c in compressors], float)
    best = int(sizes.argmin())
    score = 1 / np.exp((sizes[best] - sizes) / (0.01 * sizes[best] + 1)).sum()
    second = np.delete(sizes, best).min() if len(sizes) > 1 else np.inf
    return languages[best], float(score), bool(second - sizes[best] >= model.min_margin * sizes[best])


def _answers(rows: list[tuple[str, float, bool]]) -> pa.Array:
    lang, score, reliable = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(reliable, pa.bool_())],
        ["lang", "score", "reliable"])
