"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are identical)
that is at least ``REPEATS`` periods and ``LEAST`` words long and that no neighbouring word
extends. Generated loops, pasted lines and broken page layouts look like this.

For every power of two L, texts are cut into blocks of L words. A run with a period from L to
2L - 1 holds a whole block that occurs again one period later, inside the 2L - 1 words that
follow the block. Convolving block and window gives, for every distance, the sum of squared
differences between the words; it is zero where the block occurs. The convolution is a
number-theoretic transform over integers modulo a prime, so nothing is rounded. Sums that are a
multiple of the prime by chance are sorted out by comparing the words themselves. Distances
found are the seeds: neighbouring blocks with the same distance are one stretch, which is
extended word by word to both sides.

Two cheap tests spare most blocks the transform: every word of a periodic block must return
within the window, and a block inside a run of a smaller period can't belong to another one.

Texts are worked on in whole Arrow batches, so short ones cost no step of their own. A text is
never split; the time for one of n words grows as n log n.

Defined results: a null or empty text, or one of blanks, has no runs and collapses to an empty
text; repeated rows each get their own result; words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlens.llm.textarrays import byte_values, mixed, text_chunks, word_bounds, word_hashes

#: Periods and words that a run has at least.
REPEATS, LEAST = 4, 6
#: A prime below 2**31 with roots of unity for every power of two up to 2**27, which is also the
#: longest period that can be found, and a generator.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Words that one step of vector operations covers.
STEP = 1 << 20
_roots: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _twiddles(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first size / 2 powers of a root of unity of order ``size``, and of its inverse."""
    if size not in _roots:
        both = []
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        for base in (root, pow(root, -1, PRIME)):
            row = np.ones(1, dtype=np.uint64)
            while len(row) < size // 2:
                row = np.concatenate((row, row * np.uint64(pow(base, len(row), PRIME)) % np.uint64(PRIME)))
            both.append(row)
        _roots[size] = tuple(both)
    return _roots[size]


def transformed(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every row, in bit-reversed order. The length of a row
    is a power of two."""
    prime, count, size = np.uint64(PRIME), *rows.shape
    while size > 1:
        half = size // 2
        parts = rows.reshape(-1, 2, half)
        low, high = parts[:, 0], parts[:, 1]
        rows = np.stack(((low + high) % prime, (low + prime - high) * _twiddles(size)[0] % prime), axis=1)
        size = half
    return rows.reshape(count, -1)


def restored(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transformed``."""
    prime, count, length = np.uint64(PRIME), *rows.shape
    size = 2
    while size <= length:
        parts = rows.reshape(-1, 2, size // 2)
        low, high = parts[:, 0], parts[:, 1] * _twiddles(size)[1] % prime
        rows = np.stack(((low + high) % prime, (low + prime - high) % prime), axis=1)
        size *= 2
    return rows.reshape(count, length) * np.uint64(pow(length, -1, PRIME)) % prime


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo the prime, between each block of L numbers and the L
    stretches of its window (2L numbers) that start at 0 to L - 1."""
    prime, size = np.uint64(PRIME), blocks.shape[1]
    # The reversed block turns the convolution into a correlation.
    turned = np.zeros_like(windows)
    turned[:, 0] = blocks[:, 0]
    turned[:, size + 1 :] = blocks[:, :0:-1]
    both = restored(transformed(turned) * transformed(windows) % prime)[:, :size]
    squares = np.zeros((len(windows), 2 * size + 1), dtype=np.uint64)
    np.cumsum(windows * windows % prime, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % prime).sum(axis=1, dtype=np.uint64)[:, None]
    return (own + squares[:, size : 2 * size] - squares[:, :size] + np.uint64(2) * (prime - both)) % prime


def _same(words: np.ndarray, left: np.ndarray, right: np.ndarray, size: int, step: int) -> np.ndarray:
    """How many of the next ``size`` words agree, going from each ``left`` and ``right`` in the
    direction ``step``. The ends of ``words`` agree with nothing."""
    out, top = np.zeros(len(left), dtype=np.int64), len(words) - 1
    going, done, width = np.arange(len(left)), 0, 16
    while len(going) and done < size:
        width = min(width, size - done)
        way, on = (done + np.arange(width)) * step, []
        for k in range(0, len(going), max(1, STEP // width)):
            own = going[k : k + max(1, STEP // width)]
            a, b = left[own, None] + way, right[own, None] + way
            same = (np.minimum(a, b) >= 0) & (np.maximum(a, b) <= top) & (words[np.clip(a, 0, top)] == words[np.clip(b, 0, top)])
            whole = same.all(axis=1)
            out[own] = done + np.where(whole, width, same.argmin(axis=1))
            on.append(own[whole])
        going, done, width = np.concatenate(on), done + width, 4 * width
    return out


def _occurrences(words: np.ndarray, numbers: np.ndarray, starts: np.ndarray, size: int, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words at ``starts`` and the distances from ``size`` to 2 * size - 1 at
    which they occur again, unless a known run covers both."""
    found, rows = [np.zeros((0, 2), dtype=np.int64)], max(1, STEP // (2 * size))
    for k in range(0, len(starts), rows):
        own = starts[k : k + rows]
        around = np.minimum(own[:, None] + np.arange(3 * size), len(words) - 1)
        block, shift = np.nonzero(mismatches(numbers[around[:, :size]], numbers[around[:, size:]]) == 0)
        found.append(np.stack((own[block], shift + size), axis=1))
    begin, distance = np.concatenate(found).T
    end = begin + distance + size
    new = (end <= len(words)) & (covered[begin] < end)
    begin, distance = begin[new], distance[new]
    real = _same(words, begin, begin + distance, size, 1) == size
    return begin[real], distance[real]


def runs(words: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``words``, by start and then by period. Texts
    are told apart by a number between them that occurs only once; ``longest`` is the length of the
    longest text."""
    n = len(words)
    longest = n if longest is None else longest
    done = [np.zeros((0, 3), dtype=np.int64)]
    # Sorted by word and place, the next occurrence of a word from any place on is one search away.
    _, rank = np.unique(words, return_inverse=True)
    places = np.sort(rank * np.int64(n) + np.arange(n))
    numbers = mixed(words.astype(np.uint64)) % np.uint64(PRIME)
    covered = np.zeros(n + 1, dtype=np.int64)  # the end of the run that covers a place
    size = 1
    while REPEATS * size <= longest:
        starts = np.arange(0, n - 2 * size + 1, size)
        starts = starts[covered[starts] < starts + 3 * size]
        for k in dict.fromkeys(int(x) for x in np.linspace(0, size - 1, min(size, 12))):
            at = starts + k
            wanted = rank[at] * np.int64(n) + at + size
            following = places[np.minimum(np.searchsorted(places, wanted), n - 1)]
            starts = starts[(following >= wanted) & (following < wanted + size)]
        if len(starts):
            begin, period = _occurrences(words, numbers, starts, size, covered)
            order = np.lexsort((begin, period))
            begin, period = begin[order], period[order]
            new = np.append(True, (period[1:] != period[:-1]) | (begin[1:] != begin[:-1] + size))[: len(begin)]
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(begin))[: len(first)] - 1
            low, high, own = begin[first], begin[last] + size, period[first]
            before, behind = _same(words, low - 1, low - 1 + own, size, -1), _same(words, high, high + own, size, 1)
            low, high = low - before, high + behind + own
            # A whole block more on one side was left out for lying in a run with a smaller period.
            long = (high - low >= np.maximum(LEAST, REPEATS * own)) & (np.maximum(before, behind) < size)
            made = np.stack((low, high - low, own), axis=1)[long]
            done.append(made)
            for a, length, _ in made.tolist():
                covered[a : a + length] = np.maximum(covered[a : a + length], a + length)
        size *= 2
    every = np.concatenate(done)
    # A stretch has every multiple of its period as a period too: the smallest one counts.
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    every = every[np.append(True, (every[1:, :2] != every[:-1, :2]).any(axis=1))[: len(every)]]
    return tuple(every[np.lexsort((every[:, 2], every[:, 0]))].T)


def period_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words, by start and then by period) and
    ``collapsed`` of every document (doc_id, text). ``collapsed`` is the text with the first
    period of each run only, its words joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values()
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch, "text"):
                starts, ends, firsts = word_bounds(data, offsets)
                names = np.unique(word_hashes(data, starts, ends, values), return_inverse=True)[1]
                # One number of its own behind each text keeps runs inside it.
                rows = np.arange(end - first)
                apart = np.insert(names, firsts[1:], len(names) + rows)
                start, length, period = runs(apart, int(np.diff(firsts).max(initial=0)))
                row = np.searchsorted(firsts[1:] + rows, start, side="left")
                edge = np.zeros(len(apart) + 1, dtype=np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                kept = np.delete(np.cumsum(edge[:-1]) == 0, firsts[1:] + rows)
                bounds = np.searchsorted(row, np.append(rows, end - first))
                fields = [pa.array(x) for x in (start - firsts[row] - row, length, period)]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], lists, _joined(data, starts[kept], ends[kept], np.concatenate(([0], np.cumsum(kept)))[firsts])],
                    names=["doc_id", "runs", "collapsed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """The words of each row, joined by one space."""
    edge = np.zeros(len(data) + 2, dtype=np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8) > 0
    # The blank behind a word stands for the space, except behind the last word of a row.
    text = np.append(data, np.uint8(32))
    last = np.zeros(len(starts), dtype=bool)
    last[firsts[1:][np.diff(firsts) > 0] - 1] = True
    spaces = ends[~last]
    keep[spaces] = True
    text[spaces] = 32
    sizes = np.concatenate(([0], np.cumsum(ends - starts + ~last)))
    return pa.LargeStringArray.from_buffers(len(firsts) - 1, pa.py_buffer(sizes[firsts].astype(np.int64)), pa.py_buffer(text[keep])).cast(pa.string())
