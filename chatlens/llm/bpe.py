"""Byte-pair encoding and decoding of whole texts through a table of distinct words.

Texts are split into the words that the tokenizer never merges across. Every block of texts
keeps its distinct words and, for each position, the number of its word. The distinct words
of all blocks meet by hash, so each one is encoded once; its ids go back to the blocks and are
joined to the positions. Decoding joins every id to its piece of bytes.

Words and ids travel as packed arrays, one row for a block and shard, which keeps the shuffle
below the size of the texts. A word that fills a third of all texts is one entry per block.

Defined results: a null text is encoded as an empty one, with no ids; repeated rows each get
their own result; strings of special tokens inside a text get the special token's id, as the
tokenizer's own default does.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.textarrays import byte_values, text_chunks, word_hashes

if TYPE_CHECKING:
    from tokenizers import Tokenizer

BLOCK_BYTES = 12 << 20
#: Words that the tokenizer gets at once.
ENCODED = 2000
LETTER, NUMBER, SPACE, OTHER = range(4)
#: The endings that the split pattern cuts off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def packed(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 3)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


@dataclass
class Vocabulary:
    """A byte-level BPE tokenizer file: its text, special strings and the bytes of each id."""

    source: str
    special: list[str]
    pieces: np.ndarray
    bounds: np.ndarray
    kinds: np.ndarray

    @staticmethod
    def read(path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            source = file.read()
        spec = json.loads(source)
        # Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        pieces = {number: bytes(letters[c] for c in token) for token, number in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces |= {number: token.encode() for token, number in special.items()}
        ordered = [pieces.get(k, b"") for k in range(max(pieces) + 1)]
        kinds = np.full(0x110000, OTHER, dtype=np.uint8)
        everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for found in regex.finditer(pattern, everything):
                kinds[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
        bounds = np.concatenate(([0], np.cumsum([len(p) for p in ordered])))
        return Vocabulary(source, list(special), np.frombuffer(b"".join(ordered), np.uint8), bounds, kinds)


def word_starts(data: np.ndarray, offsets: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Byte offsets where words start in UTF-8 ``data`` whose rows start at ``offsets``.

    A word is a run of letters, of numbers or of other signs, each with one space before it if
    there is one; a run of blanks without that space; or an apostrophe with its ending."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the byte where each character starts
    text = data.tobytes()
    codes = np.frombuffer(text.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    edges = [offsets[:-1]]
    special = np.zeros(0, dtype=np.int64)
    if words.special:
        spans = [found.span() for found in re.finditer(b"|".join(re.escape(x.encode()) for x in words.special), text)]
        rows = np.searchsorted(offsets, [a for a, _ in spans], side="right") - 1
        spans = [span for span, row in zip(spans, rows) if span[1] <= offsets[row + 1]]
        special = np.array([x for span in spans for x in span], dtype=np.int64)
        edges.append(special)
    n = len(codes)
    edge = np.zeros(n + 1, dtype=bool)  # a text, or a part beside a special token, starts here
    edge[np.searchsorted(at, np.concatenate(edges))] = True
    edge[n] = True
    kind = words.kinds[codes]
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    space, blank = codes == 32, kind == SPACE
    # The last of several blanks stands alone or, if it is a space, joins what follows.
    start[:-1] |= blank[:-1] & ~blank[1:] & ~edge[1:-1]
    start[1:] &= ~(space[:-1] & ~blank[1:] & ~edge[1:-1])
    for k in np.flatnonzero(start & (codes == 39)):
        for ending in ENDINGS:
            end = k + 1 + len(ending)
            if end <= n and not edge[k + 1 : end].any() and all(codes[k + 1 + j] == ord(c) for j, c in enumerate(ending)):
                start[k + 1 : end] = False
                if end < n and kind[end] == LETTER:
                    start[end] = True
                break
    for a, b in special.reshape(-1, 2):
        start[np.searchsorted(at, a) + 1 : np.searchsorted(at, b)] = False
    return at[start]


class _Block:
    """Texts of one block: the numbers of their words in order, and the distinct words."""

    def __init__(self) -> None:
        self.keys, self.numbers, self.hashes, self.words, self.counts = [], [], [], [], []
        self.size = self.seen = 0

    def add(self, keys: pa.Array, data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary, values: np.ndarray) -> None:
        starts = word_starts(data, offsets, vocabulary)
        ends = np.append(starts[1:], len(data))
        found, first, number = np.unique(word_hashes(data, starts, ends, values), return_index=True, return_inverse=True)
        text = data.tobytes()
        self.keys.append(keys)
        self.counts.append(np.diff(np.searchsorted(starts, offsets)))
        self.hashes.append(found)
        self.words += [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        self.numbers.append((number + self.seen).astype(np.uint32))
        self.seen += len(found)
        self.size += len(data)

    def close(self, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Word number of every position, words of each text, shard of each word, the words;
        frequent words have low numbers, which pack well."""
        hashes, first, number = np.unique(np.concatenate(self.hashes), return_index=True, return_inverse=True)
        used = number[np.concatenate(self.numbers)]
        order = np.argsort(-np.bincount(used, minlength=len(hashes)), kind="stable")
        rank = np.empty(len(order), dtype=np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        shard = (hashes[order] % np.uint64(shards)).astype(np.uint16)
        return rank[used], np.concatenate(self.counts), shard, [self.words[k] for k in first[order]]


def _blocks(docs: DataFrame, vocabulary: Vocabulary, shards: int, want_words: bool) -> DataFrame:
    """Either the distinct words of each block and shard, or the positions of each block.

    A block is named by its texts, so both results name it alike."""
    key_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, block, name = byte_values(), _Block(), hashlib.sha256()

        def rows() -> Iterator[pa.RecordBatch]:
            numbers, counts, shard, words = block.close(shards)
            label = name.hexdigest()
            if not want_words:
                keys = pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), pa.concat_arrays(block.keys))
                arrays = [pa.array([label]), keys, *(pa.array([packed(x)], pa.binary()) for x in (counts.astype(np.uint32), numbers, shard))]
                yield pa.RecordBatch.from_arrays(arrays, names=["block", "keys", "counts", "numbers", "shards"])
                return
            order = np.argsort(shard, kind="stable")
            ends = np.cumsum(np.bincount(shard, minlength=shards))
            for k in range(shards):
                own = [words[j] for j in order[ends[k - 1] if k else 0 : ends[k]]]
                if own:
                    sizes = np.array([len(x) for x in own], dtype=np.uint32)
                    arrays = [pa.array([label]), pa.array([k], pa.int32()), pa.array([packed(sizes)], pa.binary()), pa.array([zstandard.compress(b"".join(own), 3)], pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, names=["block", "shard", "sizes", "words"])

        for batch in batches:
            for first, end, data, offsets in text_chunks(batch, "text"):
                block.add(batch.column(0)[first:end], data, offsets, vocabulary, values)
                name.update(data)
                name.update(str(batch.column(0)[first:end].to_pylist()).encode())
                if block.size >= BLOCK_BYTES:
                    yield from rows()
                    block, name = _Block(), hashlib.sha256()
        if block.keys:
            yield from rows()

    kind = "block string, shard int, sizes binary, words binary" if want_words else f"block string, keys array<{key_type}>, counts binary, numbers binary, shards binary"
    return docs.select("doc_id", "text").mapInArrow(run, kind)


@lru_cache(maxsize=2)
def loaded_tokenizer(source: str) -> Tokenizer:
    """The tokenizer of a file's text, kept for later tasks of the same process. It starts no
    threads: a task has one core, and every thread would keep memory of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_encoder(source: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the joined ids of words and the bounds of each word's ids. It takes few
    words at a time, since the tokenizer's own results are far larger than the ids."""
    tokenizer = loaded_tokenizer(source)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes, ids = np.zeros(len(words) + 1, np.int64), [np.zeros(0, np.int32)]
        for k in range(0, len(words), ENCODED):
            made = [own.ids for own in tokenizer.encode_batch_fast(words[k : k + ENCODED], add_special_tokens=False)]
            sizes[k + 1 : k + 1 + len(made)] = [len(own) for own in made]
            ids.append(np.fromiter(chain.from_iterable(made), np.int32))
        return np.concatenate(ids), np.cumsum(sizes)

    return encode


def _encoded_words(words: DataFrame, source: str) -> DataFrame:
    """Ids of every word, in the order of its row; a word of many blocks is encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(source)
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for block, shard, sizes, text in zip(*(column.to_pylist() for column in batch.columns)):
                ends, text = np.cumsum(unpacked(sizes, np.uint32)).tolist(), zstandard.decompress(text)
                own = [text[a:b] for a, b in zip([0, *ends], ends)]
                fresh = [word for word in own if word not in known]
                made, bounds = encode([word.decode("utf-8") for word in fresh])
                flat = made.tobytes()
                known |= {word: flat[4 * a : 4 * b] for word, a, b in zip(fresh, bounds.tolist(), bounds[1:].tolist())}
                ids = [known[word] for word in own]
                arrays = [[block], [shard], [packed(np.array([len(x) // 4 for x in ids], np.uint32))], [zstandard.compress(b"".join(ids), 3)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, t) for a, t in zip(arrays, (pa.string(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["block", "shard", "sizes", "ids"],
                )

    return words.mapInArrow(run, "block string, shard int, sizes binary, ids binary")


def picked(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[bounds[k]:bounds[k + 1]]`` for every ``k`` in ``chosen``, joined, and the ends."""
    sizes = bounds[chosen + 1] - bounds[chosen]
    ends = np.cumsum(sizes)
    steps = np.arange(ends[-1] if len(ends) else 0)
    return values[steps + np.repeat(bounds[chosen] - (ends - sizes), sizes)], ends


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit)."""
    return _encoded(docs, vocabulary, {"ids": ("binary", pa.binary())}, lambda ids: (ids.tobytes(),))


def _encoded(
    docs: DataFrame, vocabulary: Vocabulary, columns: dict[str, tuple[str, pa.DataType]],
    told: Callable[[np.ndarray], tuple], shards: int | None = None,
) -> DataFrame:
    """doc_id and what ``told`` makes of the ids of every text. It runs where the ids are joined,
    so a task needs no second Python process and ids do not travel further than they must."""
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_type = docs.schema["doc_id"].dataType
    words = _blocks(docs, vocabulary, shards, want_words=True).repartition(shards, "shard")
    texts = _blocks(docs, vocabulary, shards, want_words=False)

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, out = [], []
        for block in left.to_pylist():
            shard, numbers = unpacked(block["shards"], np.uint16), unpacked(block["numbers"], np.uint32).astype(np.int64)
            sizes, found = np.zeros(len(shard), dtype=np.int64), {}
            order = np.argsort(shard, kind="stable")
            begins = np.searchsorted(shard[order], np.arange(shards + 1))
            parts = {row["shard"]: row for row in right.to_pylist()}
            for k, row in parts.items():
                sizes[order[begins[k] : begins[k + 1]]] = unpacked(row["sizes"], np.uint32)
                found[k] = unpacked(row["ids"], np.uint32)
            if len(order) and len(parts) != len(np.unique(shard)):
                raise RuntimeError("the texts of a block changed between two reads; write them to a table first")
            ids = np.concatenate([found[k] for k in sorted(found)]) if found else np.zeros(0, np.uint32)
            # ``ids`` follow the words by shard; bounds lead from a word's number to its ids.
            begin = np.zeros(len(shard), dtype=np.int64)
            begin[order] = np.cumsum(sizes[order]) - sizes[order]
            at = 0
            for key, count in zip(block["keys"], unpacked(block["counts"], np.uint32).tolist()):
                chosen = numbers[at : at + count]
                at += count
                own = sizes[chosen]
                ends = np.cumsum(own)
                steps = np.arange(ends[-1] if count else 0) + np.repeat(begin[chosen] - (ends - own), own)
                keys.append(key)
                out.append(told(ids[steps].astype("<u4")))
        made = {name: pa.array([row[k] for row in out], kind) for k, (name, (_, kind)) in enumerate(columns.items())}
        return pa.table({"doc_id": pa.array(keys, left.schema.field("keys").type.value_type), **made})

    pairs = texts.groupBy("block").cogroup(_encoded_words(words, vocabulary.source).groupBy("block"))
    kinds = "".join(f", {name} {kind}" for name, (kind, _) in columns.items())
    return pairs.applyInArrow(join, f"doc_id {key_type.simpleString()}{kinds}")


def decoded(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a sequence of ids, each joined to its piece."""
    data, _ = picked(vocabulary.pieces, vocabulary.bounds, ids.astype(np.int64))
    return data.tobytes().decode("utf-8", "replace")


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, number of ids, and digests of the ids and of the text decoded from them."""

    def told(ids: np.ndarray) -> tuple:
        text = decoded(ids, vocabulary).encode()
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text).hexdigest()

    columns = {"n_tokens": ("long", pa.int64()), "ids_sha256": ("string", pa.string()), "decoded_sha256": ("string", pa.string())}
    return _encoded(docs, vocabulary, columns, told)


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file: the argument, or the byte-level file in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), Vocabulary.read(tokenizer_path(tokenizer)))


def encoded_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and the token ids of every document as an array."""
    columns = {"ids": ("array<int>", pa.list_(pa.int32()))}
    return _encoded(docs, Vocabulary.read(tokenizer_path(tokenizer)), columns, lambda ids: (ids.view("<i4"),))
