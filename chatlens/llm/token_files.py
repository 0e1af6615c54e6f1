"""Token ids of a corpus in Parquet files that a training job can read in parts.

``write_tokens`` encodes every text, closes it with an end id and writes one row per document,
in ascending doc_id order over all files:

* ``ids`` is a list column with dictionary encoding: a page holds the few bits per token that
  its row group's vocabulary needs;
* ``doc_id`` and ``n_tokens`` are delta-encoded, so reading them alone costs next to nothing;
* row groups and pages have a set size, and page indexes lead to single documents. A filter on
  doc_id reads only the pages that hold it.

All ids in file order are one long stream. ``token_positions`` tells where in it each document
starts, from the numbers alone; ``tokens_between`` cuts any part out of it.

White space is dropped by the tokenizer, so texts are cut at it and each distinct word of a task
is encoded once; later tasks of a process know the words of earlier ones. If the tokenizer also
parts words from the marks behind them, or ignores case, words that differ in these only are encoded
once as well.

Defined results: a null or empty text is the end id alone; rows with the same doc_id follow each
other, ordered by text; rows without a doc_id come first; other columns of the input are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.bpe import loaded_tokenizer, picked, word_encoder
from chatlens.llm.stored import new_folder
from chatlens.llm.textarrays import byte_values, text_chunks, word_bounds, word_hashes

END = 2
#: Uncompressed bytes of a row group and of a page, and the rows that a page holds at most.
GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 64 << 20, 256 << 10, 2000
#: Bytes of text encoded at once.
TEXT_BYTES = 2 << 20
#: Distinct words that a process remembers before it starts anew.
REMEMBERED = 1_500_000
#: Marks that a word is cut at where they follow a letter, if the tokenizer does so as well.
MARKS = ".,;:!?"


def place() -> tuple[Column, Column]:
    """The part number in a file's name, and the row's number in the file."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return part.alias("part"), F.col("_metadata.row_index").alias("row")


LETTERS = np.isin(np.arange(256), np.frombuffer(ascii_letters.encode(), np.uint8))


class _Words:
    """Ids of single words by their hash, kept in flat arrays."""

    def __init__(self, source: str, end: int):
        tokenizer, self.end = loaded_tokenizer(source), end
        self.encode = word_encoder(source)
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        marks = [x for x in MARKS if encode(f"a{x}") == encode("a") + encode(x) and not any(x in token for token in special)]
        self.parted = np.isin(np.arange(256), [ord(x) for x in marks])
        self.exact = byte_values()
        self.folded = byte_values(fold_case=encode(ascii_uppercase) == encode(ascii_lowercase))
        self.special = [token.lower().encode() for token in special]
        self._forget()

    def _forget(self) -> None:
        """Start with the end id alone. Sorted hashes, the place of each in ``bounds``, and the ids;
        the highest hash closes the list."""
        self.hashes, self.places = np.array([np.iinfo(np.uint64).max]), np.zeros(1, np.int64)
        self.bounds, self.pieces = np.array([0, 1]), np.array([self.end], np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode ``words`` with the sorted ``hashes``, none of which is known yet."""
        made, bounds = self.encode(words)
        at = np.searchsorted(self.hashes, hashes)
        self.places = np.insert(self.places, at, len(self.bounds) - 1 + np.arange(len(words)))
        self.hashes = np.insert(self.hashes, at, hashes)
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + bounds[1:]))
        self.pieces = np.concatenate((self.pieces, made))

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of ``data``, each closed by the end id, and the offsets of the rows."""
        text = data.tobytes()
        behind = np.flatnonzero(LETTERS[data[:-1]] & self.parted[data[1:]]) + 1
        starts, ends, _ = word_bounds(data, np.concatenate((offsets, behind)))
        firsts = np.searchsorted(starts, offsets)
        # Special tokens count in their own case only.
        low = text.lower()
        values = self.exact if any(token in low for token in self.special) else self.folded
        hashes, first, number = np.unique(word_hashes(data, starts, ends, values), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        fresh = self.hashes[np.searchsorted(self.hashes, hashes)] != hashes
        words = [text[a:b].decode("utf-8") for a, b in zip(starts[first[fresh]].tolist(), ends[first[fresh]].tolist())]
        self._learn(hashes[fresh], words)
        places = self.places[np.searchsorted(self.hashes, hashes)]
        # The end id is one more word behind the last word of every row; its place is 0.
        ids, reached = picked(self.pieces, self.bounds, np.insert(places[number], firsts[1:], 0))
        return ids, np.concatenate(([0], reached[firsts[1:] + np.arange(len(offsets) - 1)]))


@lru_cache(maxsize=1)
def _known_words(source: str, end: int) -> _Words:
    """The words that earlier tasks of the same process encoded; most texts share many of them."""
    return _Words(source, end)


def _encoded(docs: DataFrame, source: str, end: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _known_words(source, end)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch, "text", TEXT_BYTES):
                ids, bounds = words.ids(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(np.diff(bounds)), lists], names=["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = END) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to ``path``. ``tokenizer`` is the file of a
    tokenizer that drops white space."""
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    # Texts are dealt and sorted before they are encoded, so each is encoded once.
    order = ["doc_id", F.xxhash64("text")]
    dealt = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#n_tokens": "false",
        "parquet.block.size": str(GROUP_BYTES),
        "parquet.page.size": str(PAGE_BYTES),
        "parquet.page.row.count.limit": str(PAGE_ROWS),
        "compression": "zstd",
    }
    _encoded(dealt, source, end).write.options(**options).parquet(path)


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before each document, to rows that have ``part``, ``row``
    and ``n_tokens`` of all documents. Only sums of whole files meet in one task."""
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = files.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("row")) - F.col("n_tokens")
    return rows.withColumn("inside", inside).join(before, "part").withColumn("start", F.col("before") + F.col("inside")).drop("before", "inside")


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens, start, part and row of every document. Reads no ids."""
    return with_starts(spark.read.parquet(path).select("doc_id", "n_tokens", *place()))


def tokens_between(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The ids from ``first`` up to ``last`` of the whole stream: doc_id, start and ids of every
    document in that part, cut at its ends. Reads the pages of these documents only."""
    wanted = token_positions(spark, path).where((F.col("start") < last) & (F.col("start") + F.col("n_tokens") > first))
    low, high, nameless = wanted.agg(F.min("doc_id"), F.max("doc_id"), F.max(F.col("doc_id").isNull())).first()
    near = F.col("doc_id").between(low, high)
    rows = spark.read.parquet(path).where(near | F.col("doc_id").isNull() if nameless else near)
    begin = F.greatest(F.lit(first) - F.col("start"), F.lit(0))
    size = F.least(F.lit(last) - F.col("start"), F.col("n_tokens")) - begin
    whole = rows.select("ids", *place()).join(wanted, ["part", "row"])
    return whole.select("doc_id", (F.col("start") + begin).alias("start"), F.slice("ids", (begin + 1).cast("int"), size.cast("int")).alias("ids"))


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    @F.pandas_udf("long")
    def checksum(ids):
        return ids.map(lambda own: zlib.crc32(np.asarray(own, dtype="<u4").tobytes()))

    return rows.withColumn("ids_crc32", checksum("ids")).drop("ids")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every document and read them back: where each document starts, how many
    ids it has, and their checksum."""
    path = new_folder(spark, "tokens")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = with_checksums(spark.read.parquet(path).select("doc_id", "n_tokens", "ids", *place()))
    return with_starts(rows).select("doc_id", "start", "n_tokens", "ids_crc32")
