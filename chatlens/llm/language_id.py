"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its byte 2-, 3- and 4-grams, hashed into buckets;
a linear layer turns the mean into one score per language. Both are learned together by
stochastic gradient descent in numpy from a bounded sample of labelled texts. A temperature
fitted on texts kept apart makes the score a probability, and the same texts give the score
below which a prediction should be rejected.

Defined results: a null text or one without any letter is ``und`` with score 0 and counts as
rejected; equal texts get equal results; without labelled rows every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.labelled import bounded_sample, held_out
from chatlens.llm.textarrays import text_chunks

SIZES = (2, 3, 4)
BUCKET_BITS = 16


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # score of every bucket for every language: embeddings times linear layer
    bias: np.ndarray
    temperature: float
    reject_below: float


def _folded() -> np.ndarray:
    """Letters in lower case; every other ASCII byte is a blank."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] = table[97:123]
    table[: 65] = table[91:97] = table[123:128] = 32
    return table


def _buckets(data: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the ``size`` bytes that start at each place."""
    n = max(len(data) - size + 1, 0)
    out = np.full(n, size * 0x9E3779B1 & 0xFFFFFFFF, dtype=np.uint32)
    for k in range(size):
        out = (out ^ data[k : k + n]) * np.uint32(0x01000193)
    return (out * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _features(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text and their shares."""
    out, fold = [], _folded()
    for batch in table.to_batches():
        for _, _, data, offsets in text_chunks(batch, "text"):
            for a, b in zip(offsets[:-1], offsets[1:]):
                found = np.concatenate([_buckets(fold[data[a:b]], n) for n in SIZES])
                buckets, counts = np.unique(found, return_counts=True)
                out.append((buckets, (counts / max(len(found), 1)).astype(np.float32)))
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(sample: pa.Table, label: str = "lang", dimensions: int = 16, epochs: int = 5, rate: float = 0.5) -> LanguageModel:
    """Learn from a table with ``text`` and ``label``; a fifth of it calibrates."""
    names = sample[label].to_pylist()
    languages = sorted(set(names))
    truth = np.array([languages.index(x) for x in names], dtype=np.int64)
    random = np.random.default_rng(7)
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer = random.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    texts = _features(sample)
    order = random.permutation(len(texts))
    apart, taught = order[: len(order) // 5], order[len(order) // 5 :]
    steps = max(1, epochs * len(taught))
    for step in range(epochs * len(taught)):
        if step % len(taught) == 0:
            taught = random.permutation(taught)
        row = taught[step % len(taught)]
        buckets, shares = texts[row]
        mean = shares @ embeddings[buckets]
        wrong = _softmax(mean @ layer + bias)
        wrong[truth[row]] -= 1
        pace = rate * (1 - step / steps)
        back = layer @ wrong
        layer -= pace * np.outer(mean, wrong)
        bias -= 0.1 * pace * wrong
        # A text's share of each bucket is tiny, so embeddings take longer steps than the layer.
        embeddings[buckets] -= (20 * pace) * np.outer(shares, back)
    weights = (embeddings @ layer).astype(np.float32)
    scores = np.array([shares @ weights[buckets] + bias for buckets, shares in (texts[i] for i in apart)]).reshape(-1, len(languages))
    real = truth[apart]
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(real)), real] + 1e-9).mean() if len(real) else 0.0
    temperature = min((float(t) for t in np.geomspace(0.05, 20, 60)), key=loss)
    return LanguageModel(languages, weights, bias, temperature, _rejection(_softmax(scores / temperature), real))


def _rejection(chances: np.ndarray, real: np.ndarray, wanted: float = 0.99) -> float:
    """The lowest score from which on at least ``wanted`` of the predictions are right."""
    if not len(real):
        return 0.5
    best, right = chances.max(axis=1), chances.argmax(axis=1) == real
    order = np.argsort(-best)
    share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(share >= wanted)
    return float(best[order][good[-1]]) if len(good) else 1.0


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and rejected of every document (doc_id, text)."""
    spoken = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = _folded()
        for batch in batches:
            names, scores = [], []
            silent = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            if model is None:
                names, scores, silent = ["und"] * len(batch), [0.0] * len(batch), np.ones(len(batch), bool)
            for first, end, data, offsets in text_chunks(batch, "text") if model else ():
                data, total, number = fold[data], np.zeros((end - first, len(model.languages))), np.zeros(end - first)
                for size in SIZES:
                    buckets = _buckets(data, size)
                    a = np.minimum(offsets[:-1], len(buckets))
                    b = np.maximum(np.minimum(offsets[1:] - size + 1, len(buckets)), a)
                    number += b - a
                    for k in range(len(model.languages)):
                        sums = np.concatenate(([0.0], np.cumsum(model.weights[:, k][buckets], dtype=np.float64)))
                        total[:, k] += sums[b] - sums[a]
                chances = _softmax((total / np.maximum(number, 1)[:, None] + model.bias) / model.temperature)
                names += [model.languages[k] for k in chances.argmax(axis=1)]
                scores += chances.max(axis=1).tolist()
            names = ["und" if s else x for s, x in zip(silent, names)]
            scores = np.where(silent, 0.0, scores)
            weak = silent | (scores < (model.reject_below if model else 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(weak)],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return spoken.mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str, most: int = 1500) -> DataFrame:
    """The language of every document, learned from at most about ``most`` texts of each
    language among the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    sample = bounded_sample(docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()), most, "lang")
    model = train(sample) if len(sample) else None
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
