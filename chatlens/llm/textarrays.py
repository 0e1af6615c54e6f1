"""Whole Arrow batches of text as numpy arrays: words, word hashes and word shingles.

The operators that look at every word of every document use these helpers inside their
tasks, so a batch is handled by a few vector operations instead of a Python step per word.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes have 64 bits: a polynomial over random byte values, then a
bit mixer; long words get a digest instead, since a polynomial modulo 2**64 is the same for some
of them (those that repeat two letters in the Thue-Morse order). Two different words or shingles
get the same hash with probability 2**-64 a pair, which the operators accept as equality.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Words of more bytes than this are hashed by a digest.
LONG_WORD = 64
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BLANKS = (9, 10, 11, 12, 13, 32)
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_values(fold_case: bool = False) -> np.ndarray:
    """A random 64-bit value for every byte; with ``fold_case``, A-Z share those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse modulo 2**64, kept per process."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        for name, factor in (("up", BASE), ("down", inverse)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``data[start:end]``; equal content gives equal hashes."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.take(values, data, out=total[1:])
    total[1:] *= up[: len(data)]
    np.cumsum(total, out=total)
    lengths = (ends - starts).astype(np.uint64)
    return mixed((total[ends] - total[starts]) * down[starts] + lengths * np.uint64(0xA24BAED4963EE407))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Like :func:`range_hashes`, for ranges that don't overlap, and safe for long ones too."""
    hashes = range_hashes(data, starts, ends, values)
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        digest = hashlib.blake2b(values[data[starts[k] : ends[k]]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    return flat_bytes(column.cast(pa.large_string()).cast(pa.large_binary()))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and its row offsets; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into row ranges of about ``size`` text bytes: first row, end row, bytes,
    offsets. A longer text is a range of its own, always whole."""
    data, offsets = flat_text(batch.column(batch.schema.get_field_index(column)))
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, rows)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, blanks: tuple[int, ...] = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the first word of each row (with the
    number of all words at its end). ``blanks`` are the bytes between words."""
    table = np.ones(256, dtype=bool)
    table[list(blanks)] = False
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = table[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one row, with the row offsets of the result.

    A row with fewer words has one shingle, its whole sequence; a row without words none."""
    counts = np.diff(firsts)
    n = len(words)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total[: max(n - k, 0)] += words[k:] * np.uint64(pow(int(BASE), k, 1 << 64))
    total = mixed(total)
    keep = np.zeros(n + 1, dtype=np.int64)
    full = counts >= width
    np.add.at(keep, firsts[:-1][full], 1)
    np.add.at(keep, firsts[1:][full] - (width - 1), -1)
    keep = np.cumsum(keep)[:n] > 0
    for row in np.flatnonzero((counts > 0) & ~full):
        a, b = firsts[row], firsts[row + 1]
        whole = np.full(1, b - a, dtype=np.uint64)
        for k in range(a, b):
            whole = mixed(whole * BASE + words[k : k + 1])
        total[a], keep[a] = whole[0], True
    sizes = np.where(full, counts - width + 1, np.minimum(counts, 1))
    return total[keep], np.concatenate(([0], np.cumsum(sizes)))
