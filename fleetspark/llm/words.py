"""Words and word n-grams of whole batches of texts as 64-bit hashes.

Texts arrive as Arrow string columns. The work is done on their UTF-8 bytes
with NumPy, a bounded number of bytes at a time, so a batch of many short
texts and one very long text cost the same memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = [0x20, *range(0x09, 0x0E)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def salted(values: np.ndarray, salt: int) -> np.ndarray:
    """An independent hash of the values for each salt."""
    step = (0x9E3779B97F4A7C15 * (salt + 1)) % 2**64
    return mixed(values + np.uint64(step))


_BYTE = np.arange(256)
_WORD = np.where(np.isin(_BYTE, SEPARATORS), 0, 1).astype(np.uint8)
_SYMBOL = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_WORD_OR_SYMBOL = np.where(np.isin(_BYTE, _SYMBOL), 2, _WORD).astype(np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LONG_WORD = 256


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts) or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch[column])
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def word_hashes(texts: pa.Array, symbols: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, with A-Z read as a-z.

    Words are runs of bytes other than ASCII white space; with ``symbols``
    runs of ASCII punctuation are words of their own. Returns the hashes and
    the bounds: the words of text i are ``hashes[bounds[i]:bounds[i + 1]]``.
    A null or blank text has none.
    """
    data, text_bounds = utf8(texts)
    if not len(data):
        return np.empty(0, np.uint64), text_bounds
    kinds = (_WORD_OR_SYMBOL if symbols else _WORD)[data]
    edges = np.empty(len(data), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=edges[1:])
    edges[text_bounds[:-1][text_bounds[:-1] < len(data)]] = True
    edges[0] = True
    starts = np.flatnonzero(edges)
    lengths = np.diff(starts, append=len(data))
    is_word = kinds[starts] != 0
    starts, lengths = starts[is_word], lengths[is_word]
    return hash_spans(data, starts, lengths), np.searchsorted(starts, text_bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of bytes eight at a time; the few very long ones one by one."""
    lowered = np.zeros(len(data) + 8, np.uint8)
    np.take(_LOWER, data, out=lowered[:len(data)])
    eights = np.ndarray(len(data), "<u8", lowered, strides=(1,))
    hashes = lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > LONG_WORD)
    left = np.flatnonzero(lengths <= LONG_WORD) if len(long) else None
    done = 0
    while left is None or len(left):
        at, size = (starts, lengths) if left is None else (starts[left], lengths[left])
        part = eights[at + done] & _FIRST_BYTES[np.minimum(size - done, 8)]
        if left is None:
            hashes = _stirred(hashes, part)
            left = np.flatnonzero(lengths > 8)
        else:
            hashes[left] = _stirred(hashes[left], part)
            left = left[size > done + 8]
        done += 8
    for k in long:
        span = lowered[starts[k]:starts[k] + lengths[k]].tobytes()
        hashes[k] = int.from_bytes(hashlib.blake2b(span, digest_size=8).digest(), "little")
    return mixed(hashes)


def _stirred(hashes: np.ndarray, part: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ part) * np.uint64(0x9FB21C651E98DF25)
    return hashes ^ (hashes >> np.uint64(32))


def text_of(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of the text that it is in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def word_ngrams(hashes: np.ndarray, bounds: np.ndarray, offsets: tuple[int, ...]
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words at the given offsets from each word, inside one text.

    Offsets (0, 1) give pairs of neighbours and (0, 2) pairs that skip a
    word. Returns the hashes and, for each, the number of its text.
    """
    span = max(offsets)
    owner = text_of(bounds)
    count = max(len(hashes) - span, 0)
    total = np.zeros(count, np.uint64)
    for k, offset in enumerate(offsets):
        total += salted(hashes[offset:offset + count], 16 + k)
    inside = owner[:count] == owner[span:span + count]
    return mixed(total[inside]), owner[:count][inside]
