"""Find benchmark items inside documents, a few edits included.

If an item of m characters occurs with at most k edits, then at least
m - q + 1 - k * q of its q-grams occur too, all close to one diagonal of the
comparison of document and item. So shared q-grams are counted in overlapping
bands of diagonals, and only bands that reach this bound are aligned. Short
items have shorter q-grams, so that the bound is at least 1 for every item.

Letter case and runs of white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetspark.llm.tables import written
from fleetspark.llm.words import mixed, text_slices

LONGEST_Q = 10
BLOCK_CHARS = 2_000_000
FOUND = "array<struct<item_id: long, edits: int>>"
_BASE = 0x9E3779B97F4A7C15


def plain(text: str | None) -> np.ndarray:
    """Code points of a text in lower case, with single spaces between words."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "surrogatepass"), np.uint32)


def qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """A hash of the q characters from each place on."""
    sums, width = chars.astype(np.uint64), 1
    for bit in f"{q:b}"[1:]:
        sums, width = sums[:-width] * np.uint64(pow(_BASE, width, 2**64)) + sums[width:], 2 * width
        if bit == "1":
            sums, width = sums[:-1] * np.uint64(_BASE) + chars[width:], width + 1
    return mixed(sums)


@dataclass
class BenchmarkIndex:
    """Where each q-gram occurs in those items of a benchmark that have the same q."""

    ids: list[int]
    items: list[np.ndarray]
    budgets: np.ndarray
    q: int

    def __post_init__(self) -> None:
        self.lengths = np.array([len(item) for item in self.items])
        self.needed = self.lengths - self.q + 1 - self.budgets * self.q
        self.steps = 2 * self.budgets + 1
        grams = [qgrams(item, self.q) for item in self.items]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.of_item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 24 if len(hashes) > 1 << 16 else 1 << 20, bool)
        self.unused_bits = np.uint64(65 - len(self.seen).bit_length())
        self.seen[self.hashes >> self.unused_bits] = True

    def search(self, joined: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item and fewest edits wherever a text of a row of texts contains an item."""
        if len(joined) < self.q:
            return
        text, item, band = self._regions(qgrams(joined, self.q), bounds)
        edits = self._aligned(joined, bounds, text, item, band)
        for t, i, e in zip(text.tolist(), item.tolist(), edits.tolist()):
            if e <= self.budgets[i]:
                yield t, self.ids[i], e

    def _regions(self, grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bands of diagonals in which enough q-grams are shared: text, item, number of the band."""
        at = np.flatnonzero(self.seen[grams >> self.unused_bits])
        entry = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        same = self.hashes[entry] == grams[at]
        at, entry = at[same], entry[same]
        times = self.count[entry]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        where = np.repeat(self.first[entry], times) + nth
        at, item = np.repeat(at, times), self.of_item[where]
        text = np.searchsorted(bounds, at, "right") - 1
        diagonal = at - bounds[text] - self.place[where] + self.lengths.max()
        band = diagonal // self.steps[item]
        pairs = text * len(self.items) + item
        width = int(band.max()) + 2 if len(band) else 1
        keys, counts = np.unique(np.concatenate([pairs * width + band + 1, pairs * width + band]), return_counts=True)
        pairs, band = np.divmod(keys, width)
        enough = counts >= self.needed[pairs % len(self.items)]
        text, item = np.divmod(pairs[enough], len(self.items))
        return text, item, band[enough] - 1

    def _aligned(self, joined: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray,
                 band: np.ndarray) -> np.ndarray:
        """The fewest edits between an item and any stretch of its band."""
        result = np.empty(len(text), np.int64)
        for cut in range(0, len(text), 512):
            part = slice(cut, cut + 512)
            result[part] = self._align(joined, bounds, text[part], item[part], band[part])
        return result

    def _align(self, joined: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray,
               band: np.ndarray) -> np.ndarray:
        lengths, steps = self.lengths[item], self.steps[item]
        pattern = np.zeros((len(item), lengths.max()), np.uint32)
        for k, i in enumerate(item):
            pattern[k, :lengths[k]] = self.items[i]
        across = np.arange(2 * steps.max())
        start = (bounds[text] + band * steps - self.lengths.max())[:, None] + across
        low, high = bounds[text][:, None], bounds[text + 1][:, None]
        far = 1 << 20
        outside = (across >= 2 * steps[:, None]) | (start > high)
        edits = np.where(outside, far, np.maximum(low - start, 0))
        for row in range(pattern.shape[1]):
            place = start + row
            inside = (place >= low) & (place < high)
            letters = joined[np.clip(place, 0, len(joined) - 1)]
            step = edits + np.where(inside, letters != pattern[:, row:row + 1], 1)
            step[:, :-1] = np.minimum(step[:, :-1], edits[:, 1:] + 1)
            step = np.minimum.accumulate(step - across, axis=1) + across
            edits = np.where(row < lengths[:, None], step, edits)
        return np.where(outside, far, edits).min(axis=1)


def benchmark_indexes(rows: list[tuple[int, str]], edit_rate: float) -> list[BenchmarkIndex]:
    """An index for each length of q-grams that the items need.

    With k edits allowed, an item of m characters keeps at least one of its
    q-grams if q is at most m / (k + 1).
    """
    groups: dict[int, list[tuple[int, np.ndarray, int]]] = {}
    for item_id, text in rows:
        item = plain(text)
        budget = int(len(item) * edit_rate)
        groups.setdefault(min(LONGEST_Q, len(item) // (budget + 1)), []).append((item_id, item, budget))
    return [BenchmarkIndex([i for i, _, _ in group], [item for _, item, _ in group],
                           np.array([budget for _, _, budget in group]), q) for q, group in groups.items()]


def find_items(indexes: list[BenchmarkIndex], texts: pa.Array) -> list[list[dict]]:
    """For each text the items in it with their fewest edits."""
    chars = [plain(text.as_py()) for text in texts]
    bounds = np.concatenate([[0], np.cumsum([len(c) for c in chars])]).astype(int)
    joined = np.concatenate(chars) if chars else np.empty(0, np.uint32)
    best: dict[tuple[int, int], int] = {}
    for index in indexes:
        for text, item_id, edits in index.search(joined, bounds):
            best[text, item_id] = min(edits, best.get((text, item_id), edits))
    found: list[list[dict]] = [[] for _ in chars]
    for (text, item_id), edits in sorted(best.items()):
        found[text].append({"item_id": item_id, "edits": edits})
    return found


def benchmark_blocks(benchmark: DataFrame, edit_rate: float = 0.08, min_chars: int = 1
                     ) -> Iterator[tuple[list, float]]:
    """The benchmark in blocks of a bounded number of characters.

    ``benchmark`` has item_id and text. Rows without an id and items with
    fewer than ``min_chars`` characters are left out. Repeated rows count once.
    """
    items = (benchmark.where(F.col("item_id").isNotNull() & (F.length("text") >= max(min_chars, 1)))
             .select(F.col("item_id").cast("long"), "text").distinct())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        rows = [(row["item_id"], row["text"]) for row in rows if len(plain(row["text"])) >= max(min_chars, 1)]
        if rows:
            yield rows, edit_rate


def items_in(block: tuple[list, float], text: Column) -> Column:
    """The items of one block that a text contains, with the edits of the best match."""
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = benchmark_indexes(*block)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
        for texts in batches:
            found = [f for part in text_slices(iter([pa.record_batch([texts], ["text"])]))
                     for f in find_items(indexes, part["text"])]
            yield pa.array(found, kind)

    return search(text)


def contaminated(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08) -> DataFrame:
    """One row for each benchmark item in each document: doc_id, item_id, edits.

    An item counts as found if at most ``edit_rate`` of its characters differ,
    rounded down: items of up to 12 characters must occur as they are.
    """
    result = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for block in benchmark_blocks(benchmark, edit_rate):
        found = documents.select("doc_id", F.explode(items_in(block, F.col("text"))).alias("found"))
        result = result.union(found.select("doc_id", "found.item_id", "found.edits"))
    return result


def decontaminated(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08,
                   min_chars: int = 20) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Items with fewer than ``min_chars`` characters remove nothing: a word or a
    name occurs in many documents that never saw the benchmark.
    """
    for number, block in enumerate(benchmark_blocks(benchmark, edit_rate, min_chars)):
        documents = written(documents, "decontaminated") if number else documents
        documents = documents.where(F.size(items_in(block, F.col("text"))) == 0)
    return documents
