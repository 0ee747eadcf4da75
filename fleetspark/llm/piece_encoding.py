"""Encode texts with a SentencePiece BPE vocabulary, and decode them again.

BPE joins neighbouring symbols, the best-scored piece first. The result has a
simple property: a row of pieces is what BPE makes of a text exactly if every
two neighbours are what BPE makes of those two alone. So each prefix of a text
ends in one certain piece. An Aho-Corasick automaton lists the pieces that end
at each character, the pair test finds the one that may follow the last piece
of the prefix before it, and the pieces are read off backwards from the end.

Vocabulary pieces begin with a space or hold none, so texts are cut in front of
spaces and each distinct stretch of a batch is encoded once.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, functions as F

from fleetspark.llm.words import utf8

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
NEVER = float("-inf")
REMEMBERED = 300_000
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class PieceVocabulary:
    """The pieces of a model by id, with their scores; control pieces have no text."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    control_ids: tuple[int, ...]
    unknown_id: int


def read_pieces(path: str) -> PieceVocabulary:
    """Read a SentencePiece BPE model file on the driver; its size is fixed.

    The model must leave texts as they are but for a space put in front, and
    must write unknown characters as bytes. Others raise ValueError.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = tuple(model.id_to_piece(k) for k in ids)
    byte_ids = tuple(k for k in ids if model.is_byte(k))
    sample = "  Two  Ａﬁ é\t \n "
    plain = model.normalize(sample) == (SPACE + sample).replace(" ", SPACE)
    if len(byte_ids) != 256 or not plain or any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in pieces):
        raise ValueError(f"{path} changes texts, lacks byte pieces or has pieces over several words")
    return PieceVocabulary(pieces, tuple(model.get_score(k) for k in ids), byte_ids,
                           tuple(k for k in ids if model.is_control(k)), model.unk_id())


class PairTest(dict):
    """Whether BPE keeps two pieces apart; with nothing on the left, whether it builds the right one."""

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        self.scores = scores
        self.steps: dict[str, list[tuple[float, str, str]] | None] = {}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = kept = self._stay_apart(*pair)
        return kept

    def _stay_apart(self, left: str, right: str) -> bool:
        """Build both pieces side by side and see whether a join over the border would come first.

        Of equal scores the join furthest to the left comes first.
        """
        rights = self._steps_of(right)
        if not left or rights is None:
            return rights is not None
        lefts = self._steps_of(left)
        i = j = 0
        while True:
            joined = self.scores.get(lefts[i][2] + rights[j][1], NEVER)
            next_left = lefts[i + 1][0] if i + 1 < len(lefts) else NEVER
            next_right = rights[j + 1][0] if j + 1 < len(rights) else NEVER
            if joined > next_left and joined >= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _steps_of(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The joins that build a piece: score, then first and last symbol after it. None if BPE never builds it."""
        if piece not in self.steps:
            symbols = list(piece)
            steps = [(0.0, symbols[0], symbols[-1])]
            while len(symbols) > 1:
                scores = [self.scores.get(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
                best = max(scores)
                if best == NEVER:
                    steps = None
                    break
                at = scores.index(best)
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
                steps.append((best, symbols[0], symbols[-1]))
            self.steps[piece] = steps
        return self.steps[piece]


class PieceEncoder:
    """Encodes stretches of text; remembers what it has worked out, within bounds."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        special = {*vocabulary.byte_ids, *vocabulary.control_ids, vocabulary.unknown_id}
        self.byte_ids = vocabulary.byte_ids
        self.ids = {piece: k for k, piece in enumerate(vocabulary.pieces) if k not in special}
        self.stay_apart = PairTest({piece: vocabulary.scores[k] for piece, k in self.ids.items()})
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}

    def ids_of(self, stretch: str) -> bytes:
        """The ids, four bytes each, of a stretch in which spaces are written as the space symbol."""
        found = self.known.get(stretch)
        if found is None:
            found = self._encoded(stretch)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(stretch) < 100:
                self.known[stretch] = found
        return found

    def _encoded(self, stretch: str) -> bytes:
        last, size, stay_apart = [""], 1, self.stay_apart
        for end, piece in self.automaton.iter(stretch):
            if size <= end:  # no piece ended in between: those characters stand alone
                last.extend(stretch[size - 1:end])
                size = end + 1
            if size == end + 1 and stay_apart[last[size - len(piece)], piece]:
                last.append(piece)
                size += 1
        last.extend(stretch[size - 1:])
        backwards, end = [], len(stretch)
        while end:
            piece = last[end]
            end -= len(piece)
            if piece in self.ids:
                backwards.append(self.ids[piece])
            else:
                backwards.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
        return array("i", reversed(backwards)).tobytes()


@lru_cache(maxsize=1)
def _encoder(vocabulary: PieceVocabulary) -> PieceEncoder:
    """The tasks of a worker process share one encoder and what it remembers."""
    return PieceEncoder(vocabulary)


def encode_texts(encoder: PieceEncoder, texts: pa.Array) -> pa.ListArray:
    """The ids of each text; none for a null or empty one."""
    parts = []
    _, bounds = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1, first + 1)
        parts.append(_encode_slice(encoder, texts.slice(first, min(last, len(texts)) - first)))
        first = last
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _encode_slice(encoder: PieceEncoder, texts: pa.Array) -> pa.ListArray:
    texts = texts.cast(pa.large_string()).fill_null("")
    before, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    marked = pc.replace_substring(pc.binary_join_element_wise(before, texts, nothing), " ", SPACE)
    data, bounds = utf8(pc.if_else(pc.equal(texts, nothing), nothing, marked))
    if not len(data):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    first, second, third = SPACE.encode()
    padded = np.append(data, [0, 0])
    spaces = (padded[:-2] == first) & (padded[1:-1] == second) & (padded[2:] == third)
    starts = spaces | (data == ord("\n"))
    starts[3:] &= ~(spaces[3:] & spaces[:-3])
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(starts)
    offsets = np.append(starts, len(data))
    stretches = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    ids = [encoder.ids_of(stretch) for stretch in stretches.dictionary.to_pylist()]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    distinct = np.frombuffer(b"".join(ids), np.int32)
    which = np.asarray(stretches.indices)
    ends = np.cumsum(lengths[which])
    begins = np.cumsum(lengths) - lengths
    taken = np.arange(ends[-1]) + np.repeat(begins[which] - (ends - lengths[which]), lengths[which])
    of_text = np.append(0, ends)[np.searchsorted(starts, bounds)]
    return pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), pa.array(distinct[taken]))


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)
NO_TEXT = b"\xff"


class PieceDecoder:
    """Puts the texts of ids together again."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        texts = [piece.replace(SPACE, " ").encode() for piece in vocabulary.pieces]
        for byte, k in enumerate(vocabulary.byte_ids):
            texts[k] = bytes([byte])
        for k in vocabulary.control_ids:
            texts[k] = NO_TEXT
        texts[vocabulary.unknown_id] = UNKNOWN_TEXT.encode()
        self.texts = pa.array(texts, pa.large_binary())
        self.control_ids = set(vocabulary.control_ids)
        self.spaced = np.array([piece.startswith(SPACE) for piece in vocabulary.pieces])

    def texts_of(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; the space that encoding put in front goes.

        A null list is an empty text. Bytes that are no character become one
        replacement character each.
        """
        numbers = ids.flatten()
        ends = np.cumsum(np.asarray(pc.list_value_length(ids).fill_null(0), np.int64))
        _, offsets, data = self.texts.take(numbers).buffers()
        offsets = np.frombuffer(offsets, np.int64) if len(numbers) else np.zeros(1, np.int64)
        bounds = offsets[np.append(0, ends)]
        firsts = np.append(0, ends[:-1])
        spaced = np.append(self.spaced[np.asarray(numbers)], False)[firsts] & (ends > firsts)
        texts = []
        for k, (start, end) in enumerate(zip(bounds[:-1] + spaced, bounds[1:])):
            try:
                texts.append(str(data[start:end], "utf-8") if end > start else "")
            except UnicodeDecodeError:
                texts.append(self._mended(numbers[firsts[k]:ends[k]].to_pylist()))
        return pa.array(texts, pa.string())

    def _mended(self, ids: list[int]) -> str:
        """Control pieces have no text but keep the bytes beside them apart."""
        runs = [[]]
        for k in ids:
            if k in self.control_ids:
                runs.append([])
            else:
                runs[-1].append(self.texts[k].as_py())
        text = "".join(b"".join(run).decode("utf-8", "each-byte") for run in runs)
        first = next((k for k in ids if k not in self.control_ids), None)
        return text[1:] if first is not None and self.spaced[first] else text


def encoded(vocabulary: PieceVocabulary, text: Column) -> Column:
    """The ids of a text, whole and without begin or end ids; none for a null or empty text."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary)
        for texts in batches:
            yield encode_texts(encoder, texts)

    return encode(text)


def decoded(vocabulary: PieceVocabulary, ids: Column) -> Column:
    """The text that ids stand for; empty for null or no ids."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(vocabulary)
        for rows in batches:
            yield decoder.texts_of(rows)

    return decode(ids)


def round_trip(vocabulary: PieceVocabulary, text: Column) -> Column:
    """A text's ids and what they decode to, worked out together: a struct of ids and text."""
    @F.arrow_udf("ids array<int>, text string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(vocabulary), PieceDecoder(vocabulary)
        for texts in batches:
            ids = encode_texts(encoder, texts)
            yield pa.StructArray.from_arrays([ids, decoder.texts_of(ids)], ["ids", "text"])

    return encode_and_decode(text)
