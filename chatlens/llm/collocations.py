"""Collocations: phrases of two to four words that occur together more often than their parts
suggest, counted with an FM-index for each shard of texts.

Texts are lower-cased (A-Z) and split into pieces at punctuation and line ends; phrases stay
within a piece. Each language is counted by itself.

1. Every task turns its texts into shards: the numbers of their words in order, with a break
   between pieces. The words of all shards are summed; rare ones can't be part of a phrase.
2. Each shard indexes its frequent words. Backward extension in the index lists every pair of
   words with its count, and the pairs of all shards are summed.
3. Each shard indexes the stretches where frequent pairs follow each other, now in both
   directions. From every pair, intervals are extended to the left and to the right up to four
   words, with counts; these are summed across shards as well.
4. One shard for each frequent phrase looks up its words.

Sums travel as sorted hashes, packed by range: every range of hashes meets in one task, which
tells the shards which of their phrases are frequent. So no phrase is sent as text before its
count is complete and high enough. The first two sums only rule phrases out; 48 bits of a hash do
for them.

Defined results: a null language is ``und``; null and empty texts hold no words; repeated rows
count each time; words and phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.bpe import picked
from chatlens.llm.stored import stored
from chatlens.llm.textarrays import BASE, byte_values, mixed, text_chunks, word_bounds, word_hashes

LONGEST = 4
#: How often a phrase must occur.
LEAST = 30
#: A phrase is dropped if a longer one around it has this share of its occurrences, in percent.
INSIDE = 80
#: Phrases kept for each language.
TOP = 2000
SHARD_BYTES = 16 << 20
#: Words of the corpus for each range of hashes that is summed at once.
RANGE_WORDS = 4 << 20
#: The part of a hash that is enough to rule phrases out.
ROUGH = ~np.uint64(0xFFFF)
PIECE_ENDS = tuple(b".,;:!?\n\x0b\x0c\r")


class _Shard:
    """Texts of one language: word numbers in order (0: break), and the distinct words."""

    def __init__(self) -> None:
        self.numbers, self.hashes, self.words, self.seen = [], [], [], 0

    def add(self, data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> None:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        starts, ends, firsts = word_bounds(data, offsets, (9, 32, *PIECE_ENDS))
        if not len(starts):
            return
        hashes, first, number = np.unique(word_hashes(data, starts, ends, values), return_index=True, return_inverse=True)
        ended = np.zeros(256, dtype=np.int64)
        ended[list(PIECE_ENDS)] = 1
        piece = np.cumsum(ended[data])[starts]
        new = np.append(True, piece[1:] != piece[:-1])
        new[firsts[:-1][np.diff(firsts) > 0]] = True
        text = data.tobytes()
        self.hashes.append(hashes)
        self.words += [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        self.numbers.append(np.insert(number + self.seen + 1, np.flatnonzero(new), 0))
        self.seen += len(hashes)

    def close(self) -> tuple[np.ndarray, list[bytes]]:
        """Word numbers from 1 on, and the words. Frequent words have low numbers, which pack well."""
        _, first, number = np.unique(np.concatenate(self.hashes), return_index=True, return_inverse=True)
        numbers = np.append(-1, number)[np.concatenate(self.numbers)]
        order = np.argsort(-np.bincount(numbers + 1, minlength=len(first) + 1)[1:], kind="stable")
        rank = np.zeros(len(order) + 1, dtype=np.int64)
        rank[order] = np.arange(len(order)) + 1
        return rank[numbers], [self.words[k] for k in first[order]]


def _packed(array: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, compressed."""
    return zstandard.compress(array.view(np.uint8).reshape(len(array), array.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def shards(docs: DataFrame) -> DataFrame:
    """The texts as shards: shard, lang, n_words, numbers, and the sizes and bytes of the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, open_, held, made = byte_values(), {}, 0, TaskContext.get().partitionId() << 32

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal made
            for lang, shard in open_.items():
                if not shard.seen:
                    continue
                numbers, words = shard.close()
                made += 1
                arrays = [numbers.astype(np.uint32), np.array([len(x) for x in words], np.uint32), np.frombuffer(b"".join(words), np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([made]), pa.array([lang]), pa.array([int((numbers > 0).sum())]), *(pa.array([_packed(x)], pa.binary()) for x in arrays)],
                    names=["shard", "lang", "n_words", "numbers", "sizes", "words"],
                )

        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy()
            for code in np.unique(codes).tolist():
                own = batch.take(pa.array(np.flatnonzero(codes == code)))
                shard = open_.setdefault(langs.dictionary[code].as_py(), _Shard())
                for _, _, data, offsets in text_chunks(own, "text"):
                    shard.add(data, offsets, values)
                    held += len(data)
            if held >= SHARD_BYTES:
                yield from rows()
                open_, held = {}, 0
        yield from rows()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "shard long, lang string, n_words long, numbers binary, sizes binary, words binary")


class Bwt:
    """The Burrows-Wheeler transform of a sequence of numbers whose suffixes are sorted by their
    first ``LONGEST`` numbers: which number stands before each suffix."""

    def __init__(self, numbers: np.ndarray):
        n = len(numbers)
        self.top = np.int64(max(n, numbers.max(initial=0)) + 1)
        rank, ahead = numbers, 1
        while ahead < LONGEST:
            pairs = rank * self.top + np.append(rank[ahead:], np.zeros(min(ahead, n), np.int64))[:n]
            rank, ahead = np.unique(pairs, return_inverse=True)[1], 2 * ahead
        self.before = numbers[np.argsort(rank, kind="stable") - 1]
        self.places = np.sort(self.before * np.int64(n) + np.arange(n))

    def step(self, number: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How many suffixes start with a smaller number, or with this one before a suffix above
        ``row``: where an interval that begins at ``row`` begins once ``number`` is put before it."""
        return np.searchsorted(self.places, number * np.int64(len(self.places)) + row)

    def extended(self, low: np.ndarray, size: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
        """Put every possible number before the phrases with intervals ``low``, ``size`` here and
        ``other``, ``size`` in the index of the opposite direction: the phrase extended, the
        number, its low, size and other."""
        ends = np.cumsum(size)
        own = np.repeat(np.arange(len(low)), size)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - (ends - size), size)
        pairs, counts = np.unique(own * self.top + self.before[rows], return_counts=True)
        own, number = pairs // self.top, pairs % self.top
        # In the opposite index the extended phrases lie side by side, ordered by the new number.
        shift = np.cumsum(counts) - counts - (ends - size)[own]
        real = number > 0
        own, number, counts, shift = own[real], number[real], counts[real], shift[real]
        return own, number, self.step(number, low[own]), counts, other[own] + shift


def _kept(numbers: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """``numbers`` with a break for everything not in ``keep``, never two breaks in a row."""
    numbers = np.concatenate(([0], np.where(keep, numbers, 0)))
    return numbers[np.append(True, (numbers[1:] > 0) | (numbers[:-1] > 0))]


def _intervals(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, start and size of the runs of equal numbers in sorted ``first``, without breaks."""
    number, low, size = np.unique(first, return_index=True, return_counts=True)
    return number[number > 0], low[number > 0], size[number > 0]


def pairs_of(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, second word and count of every pair of neighbours in ``numbers``."""
    index = Bwt(numbers)
    word, low, size = _intervals(np.sort(numbers))
    own, number, _, count, _ = index.extended(low, size, low)
    return number, word[own], count


def phrases_of(numbers: np.ndarray, known: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of two to ``LONGEST`` words, as rows of word numbers, with their counts.

    ``known`` tells which pairs (rows of two) a phrase can consist of. Phrases grow to the
    left and to the right in turn, each time in the index of that direction."""
    ahead, back = Bwt(numbers), Bwt(numbers[::-1].copy())
    word, low, size = _intervals(np.sort(numbers))
    phrase, other = word[:, None], low
    for length in range(2, LONGEST + 1):
        if length % 2:
            # To the right: the index of the reversed text puts numbers behind the phrase.
            own, number, other, size, low = back.extended(other, size, low)
            phrase = np.column_stack((phrase[own], number))
            real = known(phrase[:, -2:])
        else:
            own, number, low, size, other = ahead.extended(low, size, other)
            phrase = np.column_stack((number, phrase[own]))
            real = known(phrase[:, :2])
        phrase, low, size, other = phrase[real], low[real], size[real], other[real]
        yield phrase, size


class _Opened:
    """A shard unpacked: ``numbers`` of its words in order, and what the numbers stand for."""

    def __init__(self, row: dict):
        self.shard, self.lang = row["shard"], row["lang"]
        self.numbers = _unpacked(row["numbers"], np.uint32).astype(np.int64)
        self.ends = np.cumsum(_unpacked(row["sizes"], np.uint32).astype(np.int64))
        self.data = _unpacked(row["words"], np.uint8)
        values, letters = byte_values(), np.frombuffer(self.lang.encode(), np.uint8)
        # Words of different languages get different hashes.
        own = word_hashes(letters, np.array([0]), np.array([len(letters)]), values)
        hashes = word_hashes(self.data, np.append(0, self.ends[:-1]), self.ends, values)
        self.hashes = np.append(np.uint64(0), mixed(hashes + own * BASE))

    def keys(self, phrases: np.ndarray) -> np.ndarray:
        """A hash of each row of word numbers."""
        total = np.full(len(phrases), phrases.shape[1], dtype=np.uint64)
        for column in phrases.T:
            total = mixed(total * BASE + self.hashes[column])
        return total

    def texts(self, phrases: np.ndarray) -> pa.Array:
        """The words of each phrase, joined by spaces."""
        spaced = np.insert(self.data, self.ends, 32)
        bounds = np.concatenate(([0], self.ends + np.arange(len(self.ends)) + 1))
        made, reached = picked(spaced, bounds, phrases.ravel() - 1)
        ends = reached[phrases.shape[1] - 1 :: phrases.shape[1]]
        offsets = np.concatenate(([0], ends - np.arange(len(ends)) - 1))
        return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(np.delete(made, ends - 1))).cast(pa.string())


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


SUMS = "part int, shard long, keys binary, counts binary"
PHRASES = "lang string, phrase string, length int, f long"


def _rows(part: list[int], shard: list[int], keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.Table:
    """One row for each array of sorted keys and their counts."""
    gaps = [_packed(np.diff(own, prepend=np.uint64(0))) for own in keys]
    columns = [pa.array(part, pa.int32()), pa.array(shard, pa.int64()), pa.array(gaps, pa.binary()), pa.array([_packed(own.astype(np.uint64)) for own in counts], pa.binary())]
    return pa.table(columns, names=["part", "shard", "keys", "counts"])


def _arrays(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The keys and counts of every row."""
    keys = [np.cumsum(_unpacked(own, np.uint64), dtype=np.uint64) for own in table["keys"].to_pylist()]
    return keys, [_unpacked(own, np.uint64) for own in table["counts"].to_pylist()]


def _dealt(shard: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """The keys of a shard, sorted and cut into ``parts`` ranges."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    bounds = np.searchsorted((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
    own = np.flatnonzero(np.diff(bounds))
    cut = lambda array: [array[bounds[k] : bounds[k + 1]] for k in own]
    return _rows(own.tolist(), [shard] * len(own), cut(keys), cut(counts))


def _summed(table: pa.Table, least: int, once: bool) -> pa.Table:
    """Add up one range of all shards and give each shard those of its keys whose sum is at least
    ``least``; with ``once``, give each key to one shard only, with its sum."""
    keys, counts = _arrays(table)
    row = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) > 0))
    sums = np.add.reduceat(counts[order], first)
    if once:
        own, sums = order[first[sums >= least]], sums[sums >= least]
    else:
        sums = np.repeat(sums, np.diff(np.append(first, len(order))))
        own, sums = order[sums >= least], sums[sums >= least]
    back = np.argsort(own)
    own, sums = own[back], sums[back]
    bounds = np.searchsorted(row[own], np.arange(table.num_rows + 1))
    some = np.flatnonzero(np.diff(bounds))
    cut = lambda array: [array[bounds[k] : bounds[k + 1]] for k in some]
    return _rows([0] * len(some), table["shard"].take(pa.array(some)).to_pylist(), cut(keys[own]), cut(sums))


def phrase_counts(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``LONGEST`` words that occur at least ``least`` times (lang, phrase,
    length, f), and the number of words of each language (lang, n), from documents (lang, text)."""
    texts = stored(shards(docs))
    parts = 1 + (texts.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = _Opened(row)
                every = np.arange(1, len(text.hashes))
                yield from _dealt(text.shard, text.keys(every[:, None]) & ROUGH, np.bincount(text.numbers)[1:], parts).to_batches()

    def pairs(text: _Opened, frequent: np.ndarray, _: np.ndarray) -> pa.Table:
        """Pairs of frequent words, and these words alone."""
        every = np.arange(1, len(text.hashes))
        own = every[_among(text.keys(every[:, None]) & ROUGH, frequent)]
        keep = np.zeros(len(text.hashes), dtype=bool)
        keep[own] = True
        first, second, count = pairs_of(_kept(text.numbers, keep[text.numbers]))
        keys = np.append(text.keys(own[:, None]), text.keys(np.column_stack((first, second))))
        return _dealt(text.shard, keys & ROUGH, np.append(np.bincount(text.numbers)[own], count), parts)

    def phrases(text: _Opened, frequent: np.ndarray, _: np.ndarray) -> pa.Table:
        """Phrases whose pairs are all frequent, and frequent words."""
        known = lambda pairs: _among(text.keys(pairs) & ROUGH, frequent)
        every = np.arange(1, len(text.hashes))
        own = every[_among(text.keys(every[:, None]) & ROUGH, frequent)]
        joined = (text.numbers[:-1] > 0) & (text.numbers[1:] > 0)
        joined[joined] = known(np.column_stack((text.numbers[:-1], text.numbers[1:]))[joined])
        within = np.append(joined, False) | np.append(False, joined)
        found = [(own[:, None], np.bincount(text.numbers)[own]), *phrases_of(_kept(text.numbers, within), known)]
        return _dealt(text.shard, np.concatenate([text.keys(x) for x, _ in found]), np.concatenate([count for _, count in found]), parts)

    def named(text: _Opened, keys: np.ndarray, sums: np.ndarray) -> pa.Table:
        """The text of the phrases with these ``keys``, from where they first stand."""
        out = []
        for length in range(1, LONGEST + 1):
            places = np.arange(len(text.numbers) - length + 1)
            for k in range(length):
                places = places[text.numbers[places + k] > 0]
            own = text.keys(text.numbers[places[:, None] + np.arange(length)])
            real = _among(own, keys)
            which, first = np.unique(np.searchsorted(keys, own[real]), return_index=True)
            phrase = text.numbers[places[real][first][:, None] + np.arange(length)]
            out.append(pa.table({
                "lang": pa.array([text.lang] * len(which), pa.string()), "phrase": text.texts(phrase),
                "length": pa.array(np.full(len(which), length, np.int32)), "f": pa.array(sums[which].astype(np.int64)),
            }))
        return pa.concat_tables(out)

    def by_shard(found: DataFrame, run: Callable[[_Opened, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
        """Give every shard the keys that were found frequent."""

        def opened(left: pa.Table, right: pa.Table) -> pa.Table:
            if not right.num_rows:
                return none
            keys, counts = (np.concatenate(x) for x in _arrays(right))
            order = np.argsort(keys)
            return run(_Opened(left.to_pylist()[0]), keys[order], counts[order])

        none = _rows([], [], [], []) if schema == SUMS else pa.table([[], [], [], []], schema=pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("length", pa.int32()), ("f", pa.int64())]))
        return texts.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(opened, schema)

    def summed(sums: DataFrame, once: bool = False) -> DataFrame:
        return sums.groupBy("part").applyInArrow(lambda table: _summed(table, least, once), SUMS)

    found = summed(texts.mapInArrow(words, SUMS))
    found = summed(by_shard(found, pairs, SUMS))
    found = summed(by_shard(found, phrases, SUMS), once=True)
    return stored(by_shard(found, named, PHRASES)), texts.groupBy("lang").agg(F.sum("n_words").alias("n"))


def collocations(docs: DataFrame, least: int = LEAST, inside: int = INSIDE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a (its occurrences), l
    and r (those of its two parts at the weakest cut), n (words of the language) and score."""
    counts, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    phrases = counts.where("length > 1").withColumn("words", words)
    f = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("length")).alias("rest"))
    cuts = cuts.join(f("first", "l"), ["lang", "first"]).join(f("rest", "r"), ["lang", "rest"])
    # Whole numbers of up to 38 digits keep the quotient exact.
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    start = F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1))
    longer = phrases.where("length > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    longer = longer.select("lang", "f", "words", "size", start.alias("start"))
    around = longer.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("f").alias("around"))
    whole = F.expr(f"around is null or cast(100 as decimal(3, 0)) * around < cast({int(inside)} as decimal(3, 0)) * a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = weakest.join(around, ["lang", "phrase"], "left").where(whole).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
