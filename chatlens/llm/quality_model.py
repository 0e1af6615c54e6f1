"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A text is the set of its hashed n-grams: byte trigrams, the shapes of one, two and three
words in a row, and how often runs of words come back. Each indicator is scaled by the log
ratio of its frequency in the two classes; a linear model with hinge loss is then fitted by
dual coordinate descent. The distance from the border becomes a probability by a sigmoid
fitted on texts kept apart.

Defined results: null and empty texts share the score of a text without n-grams; equal texts
get equal scores; without rows of both labels every text scores the share of label 1, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.labelled import bounded_sample, held_out
from chatlens.llm.textarrays import byte_values, mixed, shingle_hashes, text_chunks, word_bounds, word_hashes

BITS = 18


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def _distinct(buckets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Each bucket once, without sorting: the last place that wrote a bucket keeps it."""
    at = np.arange(len(buckets), dtype=np.int32)
    places[buckets] = at
    return buckets[places[buckets] == at]


def indicators(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The distinct n-gram buckets of each text of a batch."""
    kinds = np.zeros(256, dtype=np.uint64)
    for kind, (a, b) in enumerate(((48, 58), (65, 91), (97, 123), (128, 256)), 1):
        kinds[a:b] = kind
    rest = np.array([c for c in range(33, 128) if not kinds[c]])
    kinds[rest] = rest  # signs stand for themselves
    values, places = byte_values(), np.zeros(1 << BITS, dtype=np.int32)
    top = np.uint64(64 - BITS)
    for _, _, data, offsets in text_chunks(batch, "text"):
        starts, ends, firsts = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, values)
        same = np.zeros(len(words), dtype=np.uint64)
        same[1:] = words[1:] == words[:-1]
        sizes = np.minimum(np.log2(np.maximum(ends - starts, 1)), 6).astype(np.uint64)
        shape = kinds[data[starts]] | kinds[data[np.maximum(ends - 1, 0)]] << np.uint64(8) | same << np.uint64(16) | sizes << np.uint64(20) if len(words) else same
        shape = mixed(shape + np.uint64(77))
        runs, run_rows = shingle_hashes(words, firsts, 5)
        wide = data.astype(np.uint64)
        grams = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16) if len(data) > 2 else wide[:0]
        grams = (mixed(grams + np.uint64(1)) >> top).astype(np.int64)
        for row in range(len(offsets) - 1):
            a, b = firsts[row], firsts[row + 1]
            own, run = shape[a:b], runs[run_rows[row] : run_rows[row + 1]]
            back = 1 - len(np.unique(run)) / len(run) if len(run) else 0
            facts = np.array([1000 + int(np.log2(b - a + 1)), 2000 + int(np.ceil(10 * back))], dtype=np.uint64)
            found = [own, own[1:] * np.uint64(3) + own[:-1], own[2:] * np.uint64(9) + own[1:-1] * np.uint64(3) + own[:-2], facts]
            shapes = (mixed(np.concatenate(found)) >> top).astype(np.int64)
            yield _distinct(np.concatenate((grams[offsets[row] : max(offsets[row + 1] - 2, offsets[row])], shapes)), places)


def train(sample: pa.Table, label: str = "quality", cost: float = 1.0, epochs: int = 12) -> QualityModel:
    """Learn from a table with ``text`` and a label of 0 or 1; a fifth of it sets the sigmoid."""
    truth = np.array(sample[label].to_pylist(), dtype=np.float64)
    if len(set(truth)) < 2:
        share = float(np.clip(truth.mean(), 0.01, 0.99)) if len(truth) else 0.5
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    texts = [x for batch in sample.to_batches() for x in indicators(batch)]
    random = np.random.default_rng(11)
    order = random.permutation(len(texts))
    apart, taught = order[: len(order) // 5], order[len(order) // 5 :]
    counts = np.ones((2, 1 << BITS))
    for i in taught:
        counts[int(truth[i]), texts[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    side = 2 * truth - 1
    share = np.array([np.mean(truth[taught] == k) for k in (0, 1)])
    limit = cost * 0.5 / np.maximum(share[truth.astype(int)], 1e-6)  # both classes weigh the same
    # Every text is scaled to length 1, so long texts do not outweigh short ones.
    length = np.array([np.sqrt((ratio[x] ** 2).sum() + 1) for x in texts])
    weights, bias, pull = np.zeros(1 << BITS), 0.0, np.zeros(len(texts))
    for _ in range(epochs):
        for i in random.permutation(taught):
            x = texts[i]
            scale = ratio[x] / length[i]
            slack = side[i] * (scale @ weights[x] + bias / length[i]) - 1
            new = min(max(pull[i] - slack, 0.0), limit[i])  # each text has length 1
            step = (new - pull[i]) * side[i]
            if step:
                weights[x] += step * scale
                bias += step / length[i]
                pull[i] = new
    margin = np.array([(ratio[x] @ weights[x] + bias) / length[i] for i, x in ((i, texts[i]) for i in apart)])
    slope, shift = _sigmoid(margin, truth[apart])
    # ``ratio`` and ``weights`` are needed apart only for the length of a text.
    return QualityModel(np.stack([ratio * weights, ratio**2]).astype(np.float32), bias, slope, shift)


def _sigmoid(margin: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the most likely sigmoid, by Newton steps on smoothed labels."""
    ones, zeros = truth.sum(), len(truth) - truth.sum()
    wanted = np.where(truth > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        gap, weight = p - wanted, np.maximum(p * (1 - p), 1e-9)
        h = np.array([[(weight * margin**2).sum() + 1e-3, (weight * margin).sum()], [(weight * margin).sum(), weight.sum() + 1e-3]])
        da, db = np.linalg.solve(h, [(gap * margin).sum() + 1e-3 * (a - 1), gap.sum()])
        a, b = a - np.clip(da, -2, 2), b - np.clip(db, -2, 2)
    return max(float(a), 1e-3), float(b)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted of every document (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = np.zeros(len(batch))
            if model.weights.ndim == 2:
                for row, x in enumerate(indicators(batch)):
                    pull, length = model.weights[0][x].sum(dtype=np.float64), model.weights[1][x].sum(dtype=np.float64)
                    margin[row] = (pull + model.bias) / np.sqrt(length + 1)
            chance = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def document_quality(spark: SparkSession, folder: str, most: int = 4000) -> DataFrame:
    """The quality score of every document, learned from at most about ``most`` texts of each
    label among the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col("quality").isin(0, 1)).where(~held_out())
    known = docs.join(labels.select("doc_id", "quality").dropDuplicates(["doc_id"]), "doc_id")
    model = train(bounded_sample(known, most, "quality"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
