"""Count a text's tokens under a unigram vocabulary without building them.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character. Going from left to right, the best score up to a character and the
number of pieces on that path are all that is kept. Of equal scores the path
with the longest last piece stays, as in the tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, functions as F

SPACE = "▁"
REMEMBERED = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; unknown characters fall back to bytes or to one unknown piece."""

    pieces: tuple[tuple[str, float], ...]
    bytes_for_unknown: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model file on the driver; its size is fixed."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = [model.is_byte(k) or model.is_control(k) or model.is_unknown(k) for k in ids]
    return Vocabulary(tuple((model.id_to_piece(k), model.get_score(k)) for k in ids if not special[k]),
                      any(model.is_byte(k) for k in ids))


class TokenCounter(dict):
    """Token counts by stretch of text; each is worked out once and then remembered.

    No piece reaches over the start of a word or over a line end that it
    doesn't hold, so that a text's count is the sum over such stretches. If
    the vocabulary has pieces that do, texts are counted whole.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary.pieces) - 10
        self.bytes_for_unknown = vocabulary.bytes_for_unknown
        crossing = any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece, _ in vocabulary.pieces)
        self.stretches = re.compile(r"(?s:.+)" if crossing else r" +[^ \n]*|\n[^ \n]*")

    def count(self, text: str | None) -> int:
        """The number of tokens; 0 for a null or empty text."""
        return sum(map(self.__getitem__, self.stretches.findall(" " + text))) if text else 0

    def __missing__(self, stretch: str) -> int:
        count = self._best(stretch.replace(" ", SPACE))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(stretch) < 100:
            self[stretch] = count
        return count

    def _best(self, stretch: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in stretch]
        for end, piece in self.automaton.iter(stretch):
            ending[end].append(piece)
        scores, counts, unknown_last = [0.0], [0], [False]
        for end, pieces in enumerate(ending):
            best, count, is_unknown = float("-inf"), 0, False
            for length, score in pieces:
                start = end + 1 - length
                if scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
            if not pieces or pieces[-1][0] > 1:
                if scores[end] + self.unknown > best:
                    best, is_unknown = scores[end] + self.unknown, True
                    added = len(stretch[end].encode("utf-8", "replace")) if self.bytes_for_unknown else not unknown_last[end]
                    count = counts[end] + added
            scores.append(best)
            counts.append(count)
            unknown_last.append(is_unknown)
        return counts[-1]


def token_count(vocabulary: Vocabulary, text: Column) -> Column:
    """The number of tokens of a text; 0 for a null or empty one."""
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return count(text)
