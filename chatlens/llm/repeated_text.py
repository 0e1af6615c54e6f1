"""Removal of repeated text: every byte inside a string of ``LENGTH`` bytes that starts
anywhere else too, found with a sampled suffix array.

Sorting a suffix for every byte would multiply the corpus. Instead, each possible start of a
repeated string is represented by one suffix shortly behind it: of the ``SPAN`` strings of
``LEAD`` bytes inside it, the one with the smallest hash. Equal strings choose the same one, so
repeats meet although only one suffix in about sixty bytes is sorted. The starts that one
suffix represents are its zone.

1. Sampled splitters range-partition the suffixes by their leading bytes and then by the whole
   zone; every range is sorted, and neighbours are compared. Equal zones are repeated as a
   whole. Zones with equal leading bytes but another text around them are kept for step 2, one
   for each text, and so are the first and last zone of each range, whose neighbours lie
   across the border.
2. The texts of those zones meet by their leading bytes, and their strings are compared one by
   one. Leading bytes with very many different texts around them are counted string by string
   across the cluster.
3. Each document gets its zones back and loses the bytes they cover.

Strings are compared by 64-bit hashes.

Defined results: a null text counts as empty; a text shorter than ``LENGTH`` bytes keeps all;
a row that appears twice is repeated text like any other, and both copies lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.stored import stored
from chatlens.llm.textarrays import byte_values, flat_bytes, mixed, powers, range_hashes, text_chunks

LENGTH = 200
SPAN = 128
LEAD = LENGTH - SPAN + 1
#: Texts around equal leading bytes up to which one task compares them.
TOGETHER = 50_000


def zones(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The zones of the rows of ``data``: row, first start, last start, hash of the leading
    bytes of the suffix, hash of all bytes that the zone's strings cover."""
    n = len(data)
    if n < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    up, down = powers(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:n], out=total[1:])
    leads = mixed((total[LEAD:] - total[:-LEAD]) * down[: n + 1 - LEAD])
    # The smallest hash of each SPAN neighbours, with its place in the low bits: the first wins.
    place = np.uint64((1 << max(24, n.bit_length())) - 1)
    least = (leads & ~place) | np.arange(len(leads), dtype=np.uint64)
    step = 1
    while step < SPAN:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    chosen = (least & place).astype(np.int64)
    rows = np.flatnonzero(np.diff(offsets) >= LENGTH)
    inside = np.zeros(len(chosen) + 1, dtype=np.int32)
    np.add.at(inside, offsets[rows], 1)
    np.add.at(inside, offsets[rows + 1] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    first = inside.copy()
    first[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    first[offsets[rows]] = True
    last = inside & np.append(first[1:] | ~inside[1:], True)
    low, high = np.flatnonzero(first), np.flatnonzero(last)
    row = np.searchsorted(offsets, low, side="right") - 1
    return row, low - offsets[row], high - offsets[row], leads[chosen[low]], range_hashes(data, low, high + LENGTH, values)


def _suffixes(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, _, data, offsets in text_chunks(batch, "text"):
                row, low, high, lead, whole = zones(data, offsets, values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (lead.view(np.int64), whole.view(np.int64), keys[first + row], low.astype(np.int32), high.astype(np.int32))],
                    names=["lead", "whole", "key", "low", "high"],
                )

    return texts.mapInArrow(run, "lead long, whole long, key long, low int, high int")


def _compared(suffixes: DataFrame) -> DataFrame:
    """(key, low, high, lead): zones that are repeated as a whole (lead null), and zones whose
    strings must be compared one by one."""

    def told(rows: list[np.ndarray], first_run: bool, last_run: bool) -> pa.RecordBatch:
        lead, whole, key, low, high = rows
        starts = np.flatnonzero(np.append(True, (lead[1:] != lead[:-1]) | (whole[1:] != whole[:-1])))
        sizes = np.diff(np.append(starts, len(lead)))
        own = lead[starts]
        other = np.zeros(len(starts), dtype=bool)
        other[1:] |= own[1:] == own[:-1]
        other[:-1] |= own[1:] == own[:-1]
        other[0] |= first_run
        other[-1] |= last_run
        equal, unlike = np.flatnonzero(np.repeat(sizes > 1, sizes)), starts[other]
        at = np.concatenate((equal, unlike))
        none = np.arange(len(at)) < len(equal)
        return pa.RecordBatch.from_arrays(
            [pa.array(key[at]), pa.array(low[at]), pa.array(high[at]), pa.array(lead[at], mask=none)], names=["key", "low", "high", "lead"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, begun = None, False
        for batch in batches:
            rows = [column.to_numpy() for column in batch.columns]
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            if not len(rows[0]):
                continue
            # Rows with the last leading bytes wait for the next batch; of equal zones two suffice.
            cut = int(np.flatnonzero(np.append(True, rows[0][1:] != rows[0][:-1]))[-1])
            if cut:
                yield told([x[:cut] for x in rows], not begun, False)
                begun = True
            held = [x[cut:] for x in rows]
            lead, whole = held[0], held[1]
            middle = np.zeros(len(lead), dtype=bool)
            middle[1:-1] = (whole[1:-1] == whole[:-2]) & (whole[1:-1] == whole[2:])
            if middle.any():
                rest = [x[middle] for x in held[2:]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, rest), pa.nulls(len(rest[0]), pa.int64())], names=["key", "low", "high", "lead"])
                held = [x[~middle] for x in held]
        if held is not None and len(held[0]):
            yield told(held, not begun, True)

    order = ["lead", "whole", "key", "low"]
    return suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "key long, low int, high int, lead long")


def _strings(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row and hash of every string of LENGTH bytes."""
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[row] + place
    return row, place, range_hashes(data, start, start + LENGTH, values)


def _runs(key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive places of one key as key, first and last place."""
    new = np.append(True, (key[1:] != key[:-1]) | (place[1:] != place[:-1] + 1)) if len(key) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return key[first], place[first], place[np.append(first[1:], len(key)) - 1] if len(key) else place


def _by_string(texts: DataFrame, unsure: DataFrame, together: int) -> DataFrame:
    """(key, low, high): runs of repeated strings within the zones of ``unsure``."""
    crowded = unsure.groupBy("lead").count().where(F.col("count") > together).select("lead", F.lit(True).alias("crowded"))
    covered = F.substring(F.col("text").cast("binary"), F.col("low") + 1, F.col("high") - F.col("low") + LENGTH)
    around = texts.join(unsure, "key").select("lead", "key", "low", covered.alias("bytes")).join(crowded, "lead", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values()

        def compared(part: pa.Table) -> Iterator[pa.RecordBatch]:
            key, low = part["key"].to_numpy(), part["low"].to_numpy()
            data, offsets = flat_bytes(part["bytes"].combine_chunks())
            row, place, string = _strings(data, offsets, values)
            crowd = part["crowded"].is_valid().to_numpy()
            _, number, counts = np.unique(string, return_inverse=True, return_counts=True)
            open_ = crowd[row]
            again = (counts[number] > 1) & ~open_
            found = _runs(row[again], place[again] + low[row[again]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[found[0]]), *(pa.array(x.astype(np.int32)) for x in found[1:]), pa.nulls(len(found[0]), pa.int64())], names=["key", "low", "high", "string"]
            )
            at = (place[open_] + low[row[open_]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(key[row[open_]]), pa.array(at), pa.array(at), pa.array(string[open_].view(np.int64))], names=["key", "low", "high", "string"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) < 5000:
                continue
            table = pa.Table.from_batches(held)
            lead = table["lead"].to_numpy()
            cut = int(np.flatnonzero(np.append(True, lead[1:] != lead[:-1]))[-1])
            if not cut and table["crowded"][0].as_py():
                cut = len(lead)  # these are counted across the cluster
            if cut:
                yield from compared(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if held:
            yield from compared(pa.Table.from_batches(held))

    found = stored(around.repartition("lead").sortWithinPartitions("lead").mapInArrow(run, "key long, low int, high int, string long"))
    counted = found.where("string is not null")
    repeated = counted.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    return found.where("string is null").drop("string").union(counted.join(repeated, "string").select("key", "low", "high"))


def without_repeats(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """doc_id, ``kept`` (the remaining bytes), n_bytes, n_removed and n_spans of every document."""
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(_compared(_suffixes(texts.select("key", "text"))))
    unsure = found.where("lead is not null")
    parts = found.where("lead is null").drop("lead").union(_by_string(texts.select("key", "text"), unsure, together))
    gone = parts.groupBy("key").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lows, highs in zip(batch["text"], batch["low"], batch["high"]):
                data = text.as_py().encode()
                if not lows.is_valid:
                    rows.append((data, len(data), 0, 0))
                    continue
                edge = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(edge, lows.values.to_numpy(), 1)
                np.add.at(edge, highs.values.to_numpy() + LENGTH, -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), spans))
            kept, *numbers = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.join(gone, "key", "left").select("doc_id", "text", "low", "high")
    return rows.mapInArrow(run, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without repeated text, as counts and a digest."""
    rows = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
