"""Document fingerprints: a randomised embedding of edit distance into Hamming distance.

Random walks read a text one character at a time: at every step the current character is
written out, and a shared random bit for this step and character decides whether the walk
moves on. Two texts that differ by few edits fall into step again soon after each edit, so
their outputs agree at most steps. The fingerprint samples those outputs at shared steps; the
share of equal samples estimates how alike two texts are. Samples are drawn so that texts of
nearly equal length use nearly the same steps, however long they are.

To find all near copies, the samples are cut into more groups than near fingerprints can differ
in, so two of them always share a whole group, called a band. All texts of a band are compared.

Defined results: a null text counts as empty; all empty texts share one fingerprint; equal
texts have equal fingerprints; likeness is between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.stored import stored

WALKS = 2
SAMPLES = 64
#: Texts that one task compares with each other; a larger band has a task for each pair of its blocks.
BLOCK = 2000
PERIOD = 256  # steps after which the shared random bits repeat; a step fits in one byte


class _Walk:
    """One shared random walk as linked states: ``state[character]`` is the state in which the
    next character is entered; the last item of a state is its step within the period."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        moves = random.integers(0, 2, (PERIOD, 256), dtype=np.int8)
        moves[-1] = 1  # so that every wait ends
        leave = np.empty((PERIOD, 256), dtype=np.int64)
        leave[-1] = PERIOD
        for step in range(PERIOD - 2, -1, -1):
            leave[step] = np.where(moves[step], step + 1, leave[step + 1])
        states: list[list] = [[] for _ in range(PERIOD)]
        for step, row in enumerate((leave % PERIOD).tolist()):
            states[step].extend(map(states.__getitem__, row))
            states[step].append(step)
        self.first = states[0]
        # For each sample, the steps that would be chosen as texts grow: a later step replaces
        # an earlier one with the chance that keeps every step equally likely.
        records = np.zeros((SAMPLES, 64), dtype=np.int64)
        for row in records:
            for k in range(1, 64):
                row[k] = min(int((row[k - 1] + 1) / max(1 - random.random(), 1e-9)) + 1, 1 << 60)
                row[k] = max(row[k], row[k - 1] + 1)
        self.records = records

    def samples(self, text: bytes) -> bytes:
        entered = bytes(map(itemgetter(256), accumulate(text, getitem, initial=self.first)))
        waits = np.diff(np.frombuffer(entered, np.uint8).astype(np.int64)) % PERIOD
        waits[waits == 0] = PERIOD
        ends = np.cumsum(waits)
        chosen = (self.records < ends[-1]).sum(axis=1) - 1
        steps = self.records[np.arange(SAMPLES), chosen]
        return bytes(text[k] for k in np.searchsorted(ends, steps, side="right").tolist())


def fingerprint(text: str | None, walks: list[_Walk]) -> bytes:
    """Samples of all walks, one byte each."""
    if not text:
        return bytes(SAMPLES * WALKS)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    # One byte a character: itself for Latin letters, mixed with the rest of the code otherwise.
    signs = (codes ^ (codes >> np.uint32(8)) * np.uint32(37)).astype(np.uint8).tobytes()
    return b"".join(walk.samples(signs) for walk in walks)


def fingerprints(text: str) -> Column:
    """The fingerprint of a text column, as binary."""

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        walks = shared_walks()
        for texts in batches:
            yield texts.map(lambda one: fingerprint(one, walks))

    return run(text)


def shared_walks() -> list[_Walk]:
    """The walks that all fingerprints share."""
    return [_Walk(seed) for seed in range(WALKS)]


def likeness(left: str, right: str) -> Column:
    """Share of equal samples of two fingerprint columns, on the walk that agrees most."""

    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), WALKS, SAMPLES) for s in (a, b))
        return pd.Series((x == y).mean(axis=2).max(axis=1))

    return run(left, right)


def band_starts(least: float) -> list[int]:
    """Where the bands of a walk start: one more than the samples in which near texts differ."""
    number = min(SAMPLES, int((1 - least) * SAMPLES + 1e-9) + 1)
    return [k * SAMPLES // number for k in range(number)]


def bands(print_column: str, least: float) -> Column:
    """Hashes of groups of samples; texts that agree in ``least`` of the samples share one."""
    starts = band_starts(least)
    return F.array(*(
        F.xxhash64(F.lit(walk), F.lit(a), F.substring(print_column, 1 + walk * SAMPLES + a, b - a))
        for walk in range(WALKS) for a, b in zip(starts, [*starts[1:], SAMPLES])
    ))


def _near_rows(rows: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows that share a band and are near, and their likeness. A pair that shares
    several bands is told in the first of them only."""
    starts = [walk * SAMPLES + a for walk in range(WALKS) for a in band_starts(least)]
    band, number, part, low, high = (rows[name].to_numpy() for name in ("band", "number", "part", "low", "high"))
    order = np.lexsort((part, band))
    signs = np.frombuffer(b"".join(rows["fingerprint"].to_pylist()), np.uint8).reshape(-1, WALKS * SAMPLES)[order]
    band, number, part, columns = band[order], number[order], part[order], np.ascontiguousarray(signs.T)
    ends = np.append(np.flatnonzero(band[1:] != band[:-1]) + 1, len(band))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for a, b in zip([0, *ends], ends):
        second = a + np.searchsorted(part[a:b], high[0]) if low[0] != high[0] else None
        for k in range(a, b if second is None else second):
            first = k + 1 if second is None else second
            same = columns[:, first:b] == signs[k][:, None]
            share = same.reshape(WALKS, SAMPLES, -1).sum(axis=1, dtype=np.uint8).max(axis=0) / SAMPLES
            near = np.flatnonzero(share >= least)
            if len(near):
                near = near[np.logical_and.reduceat(same[:, near], starts, axis=0).argmax(axis=0) == number[k]]
                found.append((np.full(len(near), order[k]), order[first + near], share[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _band_members(classes: DataFrame, least: float) -> DataFrame:
    """The texts of every band that has several, dealt to the tasks that compare them.
    Fingerprints are joined last, once the files that found these bands can go."""
    banded = classes.select("class_id", F.posexplode(bands("fingerprint", least)).alias("number", "band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    members = stored(banded.join(shared, "band")).join(classes, "class_id").withColumn("part", F.pmod(F.xxhash64("class_id"), "parts").cast("int"))
    tasks = 8 * int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "class_id", "fingerprint", "number", "band", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("band"), F.lit(tasks))).otherwise(F.col("band")).alias("task"),
    )


def _classes(prints: DataFrame) -> DataFrame:
    """Equal fingerprints are one class, named by its smallest doc_id."""
    return prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))


def near_counts(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """For each fingerprint of ``prints`` (doc_id, fingerprint) that has near ones: how many other
    fingerprints are near. Pairs are counted where they are found, so large groups stay small."""

    def run(rows: pa.Table) -> pa.Table:
        left, right, _ = _near_rows(rows, least)
        own, counts = np.unique(np.concatenate([left, right]), return_counts=True)
        return pa.table({"fingerprint": rows["fingerprint"].take(pa.array(own)), "near": pa.array(counts, pa.int64())})

    found = _band_members(stored(_classes(prints)), least).groupBy("task", "low", "high").applyInArrow(run, "fingerprint binary, near long")
    return stored(found.groupBy("fingerprint").agg(F.sum("near").alias("near")))


def near_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs (doc_id, near_id, likeness) of texts whose fingerprints agree in at least
    ``least`` of the samples. Equal fingerprints are one class, named by its smallest doc_id;
    a text is paired with the name of its class and of each near class with a smaller name."""
    prints = docs.select("doc_id", fingerprints("text").alias("fingerprint")).where("doc_id is not null")
    prints = stored(prints)
    classes = stored(_classes(prints))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(rows: pa.Table) -> pa.Table:
        left, right, share = _near_rows(rows, least)
        return pa.table({"a": rows["class_id"].take(pa.array(left)), "b": rows["class_id"].take(pa.array(right)), "likeness": share})

    pairs = _band_members(classes, least).groupBy("task", "low", "high").applyInArrow(run, f"a {kind}, b {kind}, likeness double")
    near = pairs.select(F.greatest("a", "b").alias("class_id"), F.least("a", "b").alias("near_id"), "likeness")
    named = near.unionByName(classes.select("class_id", F.col("class_id").alias("near_id"), F.lit(1.0).alias("likeness")))
    return prints.join(classes, "fingerprint").join(named, "class_id").where("doc_id <> near_id").select("doc_id", "near_id", "likeness")
