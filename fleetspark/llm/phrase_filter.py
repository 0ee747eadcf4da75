"""A counting quotient filter: 64-bit keys with their counts, without loss.

Keys are permuted by a function that can be undone, which spreads them evenly.
The upper bits of a permuted key, its quotient, say where its entry lies, and
the lower bits, its remainder, are stored in full. So nothing is mistaken for
something else, and an entry takes about 7 bytes instead of 16. Entries are in
order of their permuted keys: filters of many tasks merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

from fleetspark.llm.words import mixed

LARGE = 255


def restored(permuted: np.ndarray) -> np.ndarray:
    """The keys that ``mixed`` has permuted."""
    values = permuted ^ (permuted >> np.uint64(31)) ^ (permuted >> np.uint64(62))
    values = values * np.uint64(pow(0x94D049BB133111EB, -1, 2**64))
    values = values ^ (values >> np.uint64(27)) ^ (values >> np.uint64(54))
    values = values * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    return values ^ (values >> np.uint64(30)) ^ (values >> np.uint64(60))


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct permuted keys in order, and how often each occurs."""
    if counts is None:
        return np.unique(mixed(keys), return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def packed(keys: np.ndarray, counts: np.ndarray, part_bits: int) -> dict[str, object]:
    """Store ordered permuted keys that agree in their first ``part_bits`` bits."""
    bits = min(max(len(keys) - 1, 1).bit_length(), 64 - part_bits)
    while True:
        lower = 64 - part_bits - bits
        quotients = (keys << np.uint64(part_bits) if part_bits else keys) >> np.uint64(64 - bits)
        runs = np.bincount(quotients.astype(np.int64), minlength=1 << bits)
        if runs.max() <= LARGE:
            break
        bits += 1
    width = -(-lower // 8)
    remainders = keys & np.uint64((1 << lower) - 1)
    large = counts[counts >= LARGE].astype("<u8")
    return {"quotient_bits": bits, "runs": runs.astype(np.uint8).tobytes(),
            "remainders": remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
            "counts": np.minimum(counts, LARGE).astype(np.uint8).tobytes(), "large": large.tobytes()}


def unpacked(part: int, part_bits: int, quotient_bits: int, runs: bytes, remainders: bytes, counts: bytes,
             large: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ordered permuted keys of a stored filter, and their counts."""
    numbers = np.frombuffer(counts, np.uint8).astype(np.int64)
    numbers[numbers == LARGE] = np.frombuffer(large, "<u8").astype(np.int64)
    lower = 64 - part_bits - quotient_bits
    keys = np.zeros((len(numbers), 8), np.uint8)
    width = -(-lower // 8)
    keys[:, :width] = np.frombuffer(remainders, np.uint8).reshape(-1, width) if width else 0
    keys = keys.view("<u8").reshape(-1)
    quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), np.frombuffer(runs, np.uint8))
    upper = quotients | np.uint64(part << quotient_bits)
    return keys | (upper << np.uint64(lower) if lower < 64 else np.uint64(0)), numbers
