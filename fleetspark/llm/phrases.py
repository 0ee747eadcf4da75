"""Find phrases whose words occur together more often than chance would have it.

Words that are frequent enough get numbers, and texts become rows of numbers.
A phrase of k words is a pair of neighbouring phrases of k - 1 words, so every
length is counted in the same way: pairs of neighbouring numbers are packed
into 64 bits and counted in quotient filters, filters of all tasks are merged,
and frequent pairs get numbers for the next length. A phrase can't be more
frequent than its parts, so nothing frequent is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetspark.llm.phrase_filter import counted, packed, restored, unpacked
from fleetspark.llm.tables import ranked, written
from fleetspark.llm.words import hash_spans, mixed, text_slices, utf8

UNKNOWN_LANG = "und"
PHRASE_ENDS = b".,;:!?\n\x0b\x0c\r"
SENT_KEYS = 4_000_000
FILTER_KEYS = 4_000_000
PART_KEYS = 2_000_000
FILTER = ["quotient_bits", "runs", "remainders", "counts", "large"]

_IS_SPACE = np.isin(np.arange(256), list(b" \t" + PHRASE_ENDS))
_IS_END = np.isin(np.arange(256), list(PHRASE_ENDS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The words of a batch of texts: where they are, what they are and which begin a piece of text."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.data, bounds = utf8(batch["text"])
        space, filled = _IS_SPACE[self.data], np.diff(bounds) > 0
        first, last = np.append(True, space)[:len(space)], np.append(space, True)[1:]
        first[bounds[:-1][filled]] = True
        last[bounds[1:][filled] - 1] = True
        self.starts = np.flatnonzero(~space & first)
        self.ends = np.flatnonzero(~space & last) + 1
        self.of_text = np.searchsorted(bounds, self.starts, "right") - 1
        pieces = np.cumsum(_IS_END[self.data])[self.starts] + self.of_text if len(self.starts) else self.starts
        self.begins_piece = np.append(True, pieces[1:] != pieces[:-1])[:len(pieces)]
        langs = batch["lang_key"].to_numpy().view(np.uint64)
        self.keys = mixed(hash_spans(self.data, self.starts, self.ends - self.starts) ^ mixed(langs[self.of_text])).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=4 << 20):
        words = _Words(batch)
        keys, first, counts = np.unique(words.keys, return_index=True, return_counts=True)
        if len(keys):
            order = np.argsort(first)
            first = first[order]
            spans = np.stack([words.starts[first], words.ends[first]], axis=1).reshape(-1)
            texts = pa.LargeStringArray.from_buffers(len(spans) - 1, pa.py_buffer(spans), pa.py_buffer(_LOWER[words.data]))
            texts = texts.take(pa.array(np.arange(0, len(spans), 2))).cast(pa.string())
            langs = batch["lang"].take(pa.array(words.of_text[first]))
            yield pa.RecordBatch.from_arrays([langs, texts, pa.array(keys[order]), pa.array(counts[order])],
                                             ["lang", "word", "key", "n"])


def _word_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each text's words with a 0 in front of each piece of text, and where texts start and end."""
    words = _Words(batch)
    places = np.arange(len(words.keys)) + np.cumsum(words.begins_piece)
    keys = np.zeros(len(words.keys) + int(words.begins_piece.sum()), np.int64)
    keys[places] = words.keys
    per_text = np.bincount(words.of_text, minlength=batch.num_rows)
    per_text += np.bincount(words.of_text[words.begins_piece], minlength=batch.num_rows)
    return keys, np.append(0, np.cumsum(per_text))


def _pair_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The permuted pair of each number and the next one; 0 where either is no frequent phrase."""
    numbers, bounds = _flat(batch["parts"])
    return mixed(_pairs(numbers)).view(np.int64), bounds


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.asarray(column.value_lengths().fill_null(0), np.int64)
    return np.asarray(column.flatten(), np.uint32).astype(np.uint64), np.append(0, np.cumsum(lengths))


def _pairs(numbers: np.ndarray) -> np.ndarray:
    """Pack neighbours; every text begins with a 0, so none reaches over two texts."""
    following = np.append(numbers[1:], np.uint64(0))[:len(numbers)]
    return np.where((numbers != 0) & (following != 0), numbers << np.uint64(32) | following, np.uint64(0))


def _numbered(source: DataFrame, keys_of: Callable, phrases: DataFrame, size: int) -> DataFrame:
    """Replace each occurrence of a phrase by its number, 0 for all others: column parts.

    The keys go to the tasks in order, so that a key's place is its number. At
    most ``SENT_KEYS`` go at a time; with more phrases the texts are read again.
    """
    found = source.withColumn("found", F.lit(None).cast("array<int>"))
    for start in range(0, size, SENT_KEYS):
        rows = phrases.where(F.col("id").between(start + 1, start + SENT_KEYS)).select("key").toArrow()
        sent = np.sort(rows["key"].to_numpy())
        last = start + SENT_KEYS >= size
        found = written(found.mapInArrow(_look_up(keys_of, sent, start, last),
                                         "parts array<int>" if last else found.schema), "phrase-numbers")
    return found


def _look_up(keys_of: Callable, sent: np.ndarray, start: int, last: bool) -> Callable:
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches) if keys_of is _word_keys else batches:
            keys, bounds = keys_of(batch)
            places = np.minimum(np.searchsorted(sent, keys), len(sent) - 1)
            numbers = np.where((sent[places] == keys) & (keys != 0), places + start + 1, 0)
            if start:
                numbers += _flat(batch["found"])[0].astype(np.int64)
            column = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                              pa.array(numbers.astype(np.uint32).view(np.int32)))
            yield (pa.RecordBatch.from_arrays([column], ["parts"]) if last
                   else batch.set_column(batch.schema.get_field_index("found"), "found", column))

    return look_up


def _count_pairs(texts: DataFrame, part_bits: int, min_count: int) -> DataFrame:
    """Frequent pairs of neighbouring numbers: key, first, second and n.

    Tasks count into filters and cut them into parts by the first bits of the
    permuted keys. A task sends at most one row for each part, and never more
    rows than it has distinct pairs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            pairs = _pairs(_flat(batch["parts"])[0])
            waiting.append(pairs[pairs != 0])
            size += len(waiting[-1])
            if size >= FILTER_KEYS:
                yield from filters(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield from filters(np.concatenate(waiting))

    def filters(pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, counts = counted(pairs)
        parts = keys >> np.uint64(64 - part_bits) if part_bits else np.zeros(len(keys), np.uint64)
        cuts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
        for first in range(0, len(cuts), 1000):
            rows = [{"part": int(parts[a]), **packed(keys[a:b], counts[a:b], part_bits)}
                    for a, b in zip(cuts[first:first + 1000], np.append(cuts, len(keys))[first + 1:])]
            yield pa.RecordBatch.from_pylist(rows, schema=stored)

    stored = pa.schema([("part", pa.int64()), ("quotient_bits", pa.int32()),
                        *((name, pa.binary()) for name in FILTER[1:])])

    def merge(rows: pa.Table) -> pa.Table:
        filters = [unpacked(row["part"], part_bits, *(row[name] for name in FILTER)) for row in rows.to_pylist()]
        keys, counts = counted(np.concatenate([keys for keys, _ in filters]), np.concatenate([counts for _, counts in filters]))
        keys, counts = keys[counts >= min_count], counts[counts >= min_count]
        pairs = restored(keys)
        return pa.table({"key": keys.view(np.int64), "first": (pairs >> np.uint64(32)).astype(np.int64),
                         "second": (pairs & np.uint64(2**32 - 1)).astype(np.int64), "n": counts})

    filters_of_tasks = texts.mapInArrow(
        count, "part long, quotient_bits int, runs binary, remainders binary, counts binary, large binary")
    return filters_of_tasks.groupBy("part").applyInArrow(merge, "key long, first long, second long, n long")


def _with_ids(phrases: DataFrame) -> tuple[DataFrame, int]:
    """Number phrases from 1 in the order of their keys."""
    numbered = written(ranked(phrases, F.col("key"), rank="id").withColumn("id", F.col("id") + 1), "phrases")
    size = numbered.count()
    if size >= 2**32:
        raise OverflowError(f"{size} frequent phrases of one length don't fit into 32 bits; raise min_count")
    return numbered, size


def frequent_phrases(documents: DataFrame, min_count: int = 100, max_words: int = 5) -> tuple[DataFrame, list[DataFrame]]:
    """Count phrases within pieces of text, for each language by itself.

    Returns the number of words of each language (lang, words), and one table
    for each length from 1 to ``max_words`` as long as there are any: id, lang,
    phrase, last (word), n, the counts of its beginnings (heads) and of its
    ends (tails) from one word on, and the ids of the phrases without the last
    and the first word (first, second).

    Words are told apart by 64 bits of a hash.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"))
    texts = texts.withColumn("lang_key", F.xxhash64("lang"))
    words = written(texts.mapInArrow(_count_words, "lang string, word string, key long, n long")
                    .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
    totals = written(words.groupBy("lang").agg(F.sum("n").alias("words")), "languages")
    total = words.agg(F.sum("n")).first()[0] or 0
    part_bits = (total // PART_KEYS).bit_length()
    nothing = F.array().cast("array<long>")
    level, size = _with_ids(words.where(F.col("n") >= min_count).select(
        "key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
        nothing.alias("heads"), nothing.alias("tails"), F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("second")))
    levels, source, keys_of = [level], texts, _word_keys
    while size and len(levels) < max_words:
        source = _numbered(source, keys_of, level, size)
        pairs = _count_pairs(source, part_bits, min_count)
        left = level.select(F.col("id").alias("first"), "lang", "phrase", "heads", F.col("n").alias("n_first"))
        right = level.select(F.col("id").alias("second"), "last", "tails", F.col("n").alias("n_second"))
        level, size = _with_ids(pairs.join(left, "first").join(right, "second").select(
            "key", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
            F.concat("heads", F.array("n_first")).alias("heads"), F.concat("tails", F.array("n_second")).alias("tails"),
            "first", "second"))
        levels.append(level)
        keys_of = _pair_keys
    return totals, levels


def collocations(documents: DataFrame, min_count: int = 100, max_words: int = 5, absorbed_percent: int = 100,
                 best: int | None = 2000) -> DataFrame:
    """The phrases of 2 to ``max_words`` words that hold together best, for each language.

    A phrase with count a is cut into two parts with counts l and r where its
    score 1000 * a * n / (l * r), rounded down, is lowest; n is the number of
    words of the language. A phrase that ``absorbed_percent`` of the time is
    part of one longer phrase is left out. Returns lang, rank, phrase, a, l, r,
    n, score and first_words (words before the cut), ``best`` rows for each
    language or all with None.

    Null and empty texts have no words, documents without a language are one
    language (und), and repeated rows count as often as they occur. Other
    columns play no part.
    """
    totals, levels = frequent_phrases(documents, min_count, max_words)
    found = None
    for level, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            parts = longer.select(F.explode(F.array("first", "second")).alias("id"), F.col("n").alias("within"))
            level = (level.join(parts.groupBy("id").agg(F.max("within").alias("within")), "id", "left")
                     .where(F.coalesce(F.expr(f"100 * within < {absorbed_percent} * n"), F.lit(True))))
        level = level.select("lang", "phrase", F.col("n").alias("a"), "heads", "tails")
        found = level if found is None else found.union(level)
    if found is None:
        found = levels[0].limit(0).select("lang", "phrase", F.col("n").alias("a"), "heads", "tails")
    cut = F.expr("""array_min(transform(heads, (l, i) -> struct(
        (1000 * CAST(a AS DECIMAL(19, 0)) * CAST(words AS DECIMAL(16, 0)))
        div (CAST(l AS DECIMAL(19, 0)) * CAST(tails[size(tails) - i - 1] AS DECIMAL(19, 0))) AS score,
        i + 1 AS first_words, l, tails[size(tails) - i - 1] AS r)))""")
    scored = (found.join(totals, "lang").withColumn("cut", cut)
              .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score", "cut.first_words"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    if best is not None:  # the best of each share first, so that no task sorts a whole language
        share = F.pmod(F.xxhash64("phrase"), F.lit(64))
        scored = (scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
                  .where(F.col("rank") <= best))
    ranks = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    ranks = ranks.where(F.col("rank") <= best) if best is not None else ranks
    return ranks.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "first_words")
