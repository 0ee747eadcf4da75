"""A language model of three words in a row, spread over the cluster, and texts' probabilities under it.

The chance of a word after two others is the count of the three, smoothed with
its chance after the last one, and that with the word's own frequency. Every word of the training texts is counted: each slice
of texts sends its distinct words to the tasks that count them, and gets back
each word's count and a number. Numbers are given out by falling count, so
that a table of the different counts, of which n tokens have at most
sqrt(2 n), tells the exact count of any word. It is all that is broadcast.

Texts come to the model and not the model to the texts: both travel as packed
word numbers, and the tasks return sums for each text. Each word goes with the
two before it to a task of the last one, or of both if the last one is
frequent. So a task has all counts of its pairs, but not always those of the
two words before. The chance's divisor is the count of these two, which the
task of that pair knows, and as logs are summed, it is taken off there.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from fleetspark.llm.elias_fano import EliasFano, Quantised
from fleetspark.llm.tables import written
from fleetspark.llm.words import mixed, text_of, text_slices, word_hashes

START, END, UNSEEN, FIRST = 0, 1, 2, 3
WORD_BITS = 48
SHARD_BYTES = 12 << 20
PART_BYTES = 128 << 20
SLICE_BYTES = 4 << 20
CONTEXT_WEIGHT = 5.0
SLICES = "batch long, doc_id array<long>, size array<long>, trained array<boolean>, tokens binary, words array<binary>"
NUMBERS = "batch long, part int, numbers binary, counts array<long>, sizes array<long>"
OF_TEXTS = "doc_id array<long>, n array<long>, n_known array<long>, base array<double>, alone array<double>"
PAIRS = f"shard long, batch long, pairs binary, {OF_TEXTS}"
SUMS = f"batch long, text array<int>, score array<float>, {OF_TEXTS}"


@dataclass(frozen=True)
class Plan:
    """What every task knows: the counts of word numbers, and how pairs are dealt out.

    Numbers from ``starts[k]`` up to the next start have the count ``counts[k]``.
    """

    parts: int
    shards: int
    tokens: int
    types: int
    starts: np.ndarray
    counts: np.ndarray

    def number(self, count: np.ndarray, place: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The number of the word at a place among a part's words with the same count."""
        kind = np.searchsorted(-self.counts[2:], -count) + 2
        return np.where(count > 0, self.starts[np.minimum(kind, len(self.starts) - 1)] + place * self.parts + part, UNSEEN)

    def count(self, words: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.starts, words, "right") - 1]

    def chance(self, words: np.ndarray) -> np.ndarray:
        """Add-one word frequencies; all words that aren't in training count as one."""
        return (self.count(words) + 1) / (self.tokens + self.types + 1)

    def chance_after(self, last: np.ndarray, words: np.ndarray, pairs: np.ndarray | int) -> np.ndarray:
        """The chance of words after others, with which they were seen ``pairs`` times."""
        count = self.count(last)
        extra = np.maximum(count, 1) ** 0.75
        return (pairs + extra * self.chance(words)) / (count + extra)

    def log_share(self, last: np.ndarray, words: np.ndarray, pairs: np.ndarray | int,
                  triples: np.ndarray | int) -> np.ndarray:
        """What words add to their texts' log chance, with the divisor of the next word's chance.

        After two words seen n times, a word's chance is (``triples`` +
        CONTEXT_WEIGHT * its chance after the last one) / (n + CONTEXT_WEIGHT).
        Nothing comes after an end.
        """
        share = triples + CONTEXT_WEIGHT * self.chance_after(last, words, pairs)
        return np.log10(share / np.where(words == END, 1.0, pairs + CONTEXT_WEIGHT))

    def shard_of(self, last: np.ndarray, words: np.ndarray) -> np.ndarray:
        """A word's pairs are in one shard, or in as many more as its frequency asks for."""
        splits = 1 + 4 * self.count(last) * self.shards // max(self.tokens, 1)
        shard = mixed(last.astype(np.uint64)) % np.uint64(self.shards)
        return ((shard + mixed(words.astype(np.uint64)) % splits.astype(np.uint64)) % np.uint64(self.shards)).astype(np.int64)


def _packed(*columns: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of bytes; planes of zeros cost nothing."""
    planes = [column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes() for column in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 6, -1)
    wide = np.zeros((columns, planes.shape[2], 8), np.uint8)
    wide[:, :, :6] = planes.transpose(0, 2, 1)
    return wide.view("<i8").reshape(columns, -1)


def _cut(texts: DataFrame, parts: int) -> DataFrame:
    """Slices of texts as places in their lists of distinct words; an end follows each text's words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            trained = ~batch["held_out"].to_numpy(zero_copy_only=False)
            hashes, bounds = word_hashes(batch["text"])
            hashes = np.insert(np.maximum(hashes >> np.uint64(64 - WORD_BITS), np.uint64(1)), bounds[1:], np.uint64(0))
            bounds = bounds + np.arange(len(bounds))
            words, tokens = np.unique(hashes, return_inverse=True)
            counts = np.bincount(tokens, trained[text_of(bounds)], len(words))
            cuts = np.searchsorted(words * np.uint64(parts) >> np.uint64(WORD_BITS), np.arange(1, parts))
            packed = [_packed(np.diff(some, prepend=np.uint64(0)), count)
                      for some, count in zip(np.split(words, cuts), np.split(counts, cuts))]
            ids = batch["doc_id"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[:1]), pa.array([ids]), pa.array([np.diff(bounds)]), pa.array([trained]),
                 pa.array([_packed(tokens)]), pa.array([packed])],
                ["batch", "doc_id", "size", "trained", "tokens", "words"])

    return texts.mapInArrow(cut, SLICES)


def _count_part(table: pa.Table) -> pa.Table:
    """Count a part of all words, and tell each slice its words' counts and places among equal counts."""
    table = table.combine_chunks()
    lists = [_unpacked(packed.as_py(), 2) for packed in table["words"]]
    words, at = np.unique(np.concatenate([np.cumsum(some) for some, _ in lists]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([count for _, count in lists]), len(words)).astype(np.int64)
    order = np.argsort(counts, kind="stable")
    kinds, firsts, sizes = np.unique(counts[order], return_index=True, return_counts=True)
    places = np.empty(len(words), np.int64)
    places[order] = np.arange(len(words)) - np.repeat(firsts, sizes)
    numbers = [_packed(counts[some], places[some]) for some in np.split(at, np.cumsum([len(some) for some, _ in lists])[:-1])]
    others = [[]] * (table.num_rows - 1)
    return pa.table({"batch": table["batch"], "part": table["part"], "numbers": pa.array(numbers, pa.binary()),
                     "counts": pa.array([kinds, *others], pa.list_(pa.int64())),
                     "sizes": pa.array([sizes, *others], pa.list_(pa.int64()))})


def _plan(numbers: DataFrame, parts: int, shards: int, trained: int) -> Plan:
    kinds = (numbers.select(F.explode(F.arrays_zip("counts", "sizes")).alias("kind")).select("kind.*")
             .where("counts > 0").groupBy("counts").agg(F.sum("sizes").alias("words"), F.max("sizes").alias("most"))
             .orderBy(F.desc("counts")).toArrow())
    counts, words, most = (kinds[name].to_numpy().astype(np.int64) for name in ("counts", "words", "most"))
    starts = FIRST + parts * (np.cumsum(most) - most)
    return Plan(parts, shards, int(counts @ words), int(words.sum()),
                np.append([START, UNSEEN], starts), np.append([trained, 0], counts))


def score_texts(texts: DataFrame) -> DataFrame:
    """Learn from texts that aren't held out, and score all.

    ``texts`` has doc_id (unique), text and held_out. Returns for each text
    doc_id, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (log10 of the chance under add-one word
    frequencies) and score (log10 of the chance given the two words before).
    A null text is an empty one, whose only token is its end. Without
    training texts every word is as unlikely as any other.
    """
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size, trained = texts.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    parts, shards = (size or 0) // PART_BYTES + 1, (size or 0) // SHARD_BYTES + 1
    slices = written(_cut(texts, parts), "slices")
    numbers = written(slices.select("batch", F.posexplode("words").alias("part", "words"))
                      .groupBy("part").applyInArrow(_count_part, NUMBERS), "numbers")
    plan = _plan(numbers, parts, shards, trained)

    def deal(cut: pa.Table, numbers: pa.Table) -> pa.Table:
        return _deal_slice(cut, numbers, plan)

    def score(table: pa.Table) -> pa.Table:
        return _score_shard(table, plan)

    def add(table: pa.Table) -> pa.Table:
        """Add up each text's sums."""
        values = {name: table[name].combine_chunks().flatten().to_numpy() for name in table.column_names[1:]}
        ids = values["doc_id"]
        return pa.table({
            "doc_id": ids, "n_tokens": values["n"], "n_known": values["n_known"],
            "train_tokens": np.full(len(ids), plan.tokens), "base_score": values["base"],
            "score": values["alone"] + np.bincount(values["text"], values["score"], len(ids))})

    pairs = (slices.drop("words").groupBy("batch")
             .cogroup(numbers.select("batch", "part", "numbers").groupBy("batch")).applyInArrow(deal, PAIRS))
    return written(pairs.groupBy("shard").applyInArrow(score, SUMS), "sums").groupBy("batch").applyInArrow(
        add, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _deal_slice(cut: pa.Table, numbers: pa.Table, plan: Plan) -> pa.Table:
    """Pack a slice's pairs by shard; the first row has what is known of its texts without their pairs."""
    row = {name: cut[name].combine_chunks() for name in ("doc_id", "size", "trained")}
    ids, size, trained = (column.flatten().to_numpy(zero_copy_only=False) for column in row.values())
    answers = numbers.sort_by("part")
    lists = [_unpacked(packed.as_py(), 2) for packed in answers["numbers"]]
    count, place = np.concatenate(lists, axis=1)
    names = plan.number(count, place, np.repeat(answers["part"].to_numpy(), [some.shape[1] for some in lists]))
    names[0] = END
    word = names[_unpacked(cut["tokens"][0].as_py(), 1)[0]]
    text, firsts = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
    last = np.roll(word, 1)
    last[firsts] = START
    before = np.roll(last, 1)
    before[firsts] = START
    alone = (plan.count(word) == 0) | (plan.count(last) == 0)
    scores = np.where(alone, plan.log_share(last, word, 0, 0), 0.0)
    of_texts = {"doc_id": ids, "n": size, "n_known": np.bincount(text, plan.count(word) > 0).astype(np.int64),
                "base": np.bincount(text, np.log10(plan.chance(word))), "alone": np.bincount(text, scores) - np.log10(plan.count(np.array([START])) + CONTEXT_WEIGHT)}
    shard = plan.shard_of(last, word)
    rows = np.flatnonzero(~alone)
    rows = rows[np.lexsort((last[rows], shard[rows]))]
    groups = np.split(rows, np.flatnonzero(np.diff(shard[rows])) + 1)
    packed = [_packed(np.diff(last[some], prepend=0), before[some], word[some], 2 * text[some] + trained[text[some]])
              for some in groups]
    return pa.table({
        "shard": [int(shard[some[0]]) if len(some) else int(ids[0]) % plan.shards for some in groups],
        "batch": np.full(len(groups), cut["batch"][0].as_py()), "pairs": pa.array(packed, pa.binary())} | {
        name: pa.array([values] + [values[:0]] * (len(groups) - 1)) for name, values in of_texts.items()})


class WordTrie:
    """The words of a task's training texts, their successors, and those after two words.

    ``successors`` holds the numbers of each word's successors, raised by the
    word's number times the count of all second words, so that it rises
    throughout; ``pointers`` has where each word's successors start. After two
    words only successors of the last one can follow. So ``thirds`` numbers
    them by their places among these, which takes few bits, and raises them by
    the number of the two words in ``contexts``. Each successor and each third
    word has its smoothed log chance (see ``Plan.log_share``), rounded to three bytes.
    """

    def __init__(self, before: np.ndarray, last: np.ndarray, word: np.ndarray, plan: Plan, folder: str) -> None:
        heads, head = np.unique(last, return_inverse=True)
        tails, tail = np.unique(word, return_inverse=True)
        befores, before = np.unique(before, return_inverse=True)
        self.plan, self.width, self.depth = plan, len(tails), len(befores)
        pairs, pair, seen = np.unique(head * self.width + tail, return_inverse=True, return_counts=True)
        pointers = np.searchsorted(pairs, np.arange(len(heads) + 1) * self.width)
        self.reach = int(np.diff(pointers).max(initial=1))
        contexts, context = np.unique(head * self.depth + before, return_inverse=True)
        thirds, example, triples = np.unique(context * self.reach + pair - pointers[head], return_index=True, return_counts=True)
        self.heads = EliasFano(heads, folder, "heads")
        self.tails = EliasFano(tails, folder, "tails")
        self.befores = EliasFano(befores, folder, "befores")
        self.pointers = EliasFano(pointers, folder, "pointers")
        self.successors = EliasFano(pairs, folder, "successors")
        self.contexts = EliasFano(contexts, folder, "contexts")
        self.thirds = EliasFano(thirds, folder, "thirds")
        after_one = plan.log_share(heads[pairs // self.width], tails[pairs % self.width], seen, 0)
        after_two = plan.log_share(last[example], word[example], seen[pair[example]], triples)
        self.after_one = Quantised(after_one, folder, "after-one")
        self.after_two = Quantised(after_two, folder, "after-two")

    def log_share(self, before: np.ndarray, last: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The log chance of words by the longest context in which they were seen."""
        head = _each(self.heads, last)
        pair = _below(self.successors, head, self.width, _each(self.tails, word))
        context = _below(self.contexts, head, self.depth, _each(self.befores, before))
        starts = self.pointers.at(np.arange(self.pointers.size))
        place = np.where(pair >= 0, pair - starts[head], -1)
        third = _below(self.thirds, context, self.reach, place)
        logs = np.empty(len(word))
        unseen, short, whole = pair < 0, (pair >= 0) & (third < 0), third >= 0
        logs[unseen] = self.plan.log_share(last[unseen], word[unseen], 0, 0)
        logs[short] = self.after_one.at(pair[short])
        logs[whole] = self.after_two.at(third[whole])
        return logs


def _below(level: EliasFano, parent: np.ndarray, width: int, child: np.ndarray) -> np.ndarray:
    """The place of each child of a parent; -1 where there is none."""
    place = np.full(len(parent), -1)
    both = (parent >= 0) & (child >= 0)
    place[both] = _each(level, parent[both] * width + child[both])
    return place


def _each(level: EliasFano, wanted: np.ndarray) -> np.ndarray:
    names, at = np.unique(wanted, return_inverse=True)
    return level.find(names)[at]


def _score_shard(table: pa.Table, plan: Plan) -> pa.Table:
    """Learn from a shard's training texts, and sum the logs of all its words for each text."""
    table = table.combine_chunks()
    packs = [_unpacked(pairs.as_py(), 4) for pairs in table["pairs"]]
    last = np.concatenate([np.cumsum(pack[0]) for pack in packs])
    before, word = (np.concatenate([pack[k] for pack in packs]) for k in (1, 2))
    text = np.concatenate([pack[3] | k << WORD_BITS - 16 for k, pack in enumerate(packs)])
    del packs
    trained = text % 2 == 1
    texts, text = np.unique(text >> 1, return_inverse=True)
    bounds = np.searchsorted(texts, np.arange(table.num_rows + 1) << WORD_BITS - 17)
    with tempfile.TemporaryDirectory() as folder:
        logs = WordTrie(before[trained], last[trained], word[trained], plan, folder).log_share(before, last, word)

    def listed(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))

    return pa.table({
        "batch": table["batch"], "text": listed(texts & ((1 << WORD_BITS - 17) - 1), pa.int32()),
        "score": listed(np.bincount(text, logs, len(texts)), pa.float32())} | {
        name: table[name] for name in ("doc_id", "n", "n_known", "base", "alone")})
