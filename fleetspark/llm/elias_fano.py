"""Rising sequences of whole numbers in a few bits per value, and rounded logs, kept in mapped files."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np

CHUNK = 1 << 14


def _mapped(values: np.ndarray, folder: str, name: str) -> np.ndarray:
    """Write an array to a file and return it as a read-only map of that file."""
    path = os.path.join(folder, name)
    values.tofile(path)
    return np.memmap(path, values.dtype, "r", shape=values.shape) if values.size else values


class EliasFano:
    """A rising sequence: low bytes as they are, high parts as gaps in unary.

    Low parts have as many whole bytes as leave less than one step of the
    high part for each value on average, so the unary part takes about two
    bits for each value.
    """

    def __init__(self, values: np.ndarray, folder: str, name: str) -> None:
        values = values.astype(np.uint64)
        self.size = len(values)
        spread = int(values[-1]) // self.size if self.size else 0
        self.low_bytes = -(-spread.bit_length() // 8)
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64) + np.arange(self.size)
        bits = np.zeros(int(high[-1]) + 1 if self.size else 0, bool)
        bits[high] = True
        self.first_bits = high[::CHUNK].copy()
        self.firsts = values[::CHUNK].copy()
        self.high = _mapped(np.packbits(bits, bitorder="little"), folder, f"{name}-high")
        low = values.view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]
        self.low = _mapped(np.ascontiguousarray(low), folder, f"{name}-low")

    def _chunk(self, number: int) -> np.ndarray:
        """The values of one chunk."""
        start, first_bit = number * CHUNK, self.first_bits[number]
        count = min(CHUNK, self.size - start)
        last = self.first_bits[number + 1] if number + 1 < len(self.first_bits) else len(self.high) * 8
        bits = np.unpackbits(self.high[first_bit // 8:-(-last // 8)], bitorder="little")
        ones = np.flatnonzero(bits[first_bit % 8:])[:count] + first_bit
        values = np.zeros((count, 8), np.uint8)
        values[:, :self.low_bytes] = self.low[start:start + count]
        high = (ones - start - np.arange(count)).astype(np.uint64) << np.uint64(8 * self.low_bytes)
        return values.view(np.uint64).reshape(-1) | high

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at places, which must be sorted."""
        values = np.empty(len(places), np.int64)
        for number, some in _by_chunk(places // CHUNK):
            values[some] = self._chunk(number)[places[some] - number * CHUNK]
        return values

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted value, or -1; ``wanted`` must be sorted.

        The first values of all chunks tell which one has a value's successor; only such chunks are read.
        """
        wanted = wanted.astype(np.uint64)
        places = np.full(len(wanted), -1)
        for number, some in _by_chunk(np.searchsorted(self.firsts, wanted, "right") - 1):
            if number >= 0:
                values = self._chunk(number)
                successor = np.minimum(np.searchsorted(values, wanted[some]), len(values) - 1)
                places[some] = np.where(values[successor] == wanted[some], successor + number * CHUNK, -1)
        return places


def _by_chunk(numbers: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each chunk that occurs in a sorted list, and where."""
    bounds = np.append(np.flatnonzero(np.diff(numbers, prepend=-2)), len(numbers))
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield int(numbers[start]), slice(start, end)


class Quantised:
    """Logs to the nearest multiple of ``STEP``, in three bytes each; they may span 64.

    The multiples are the same in every table, so a log is rounded alike wherever it is kept.
    """

    STEP = 2.0 ** -18

    def __init__(self, values: np.ndarray, folder: str, name: str) -> None:
        steps = np.rint(values / self.STEP).astype(np.int64)
        self.low = int(steps.min()) if len(steps) else 0
        codes = (steps - self.low).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        self.codes = _mapped(np.ascontiguousarray(codes), folder, name)

    def at(self, places: np.ndarray) -> np.ndarray:
        codes = np.zeros((len(places), 4), np.uint8)
        codes[:, :3] = self.codes[places]
        return (codes.view("<u4").reshape(-1).astype(np.int64) + self.low) * self.STEP
