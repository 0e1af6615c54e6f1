"""Periodic runs, collocations and token files against brute force and round trips.

All texts are made up here."""

import glob
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from chatlens.llm import collocations, period_runs, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words):
    """Every run, found by trying all periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        a = 0
        while a + q < len(words):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            length = b - a + q
            if b > a and length >= max(6, 4 * q):
                found.setdefault((a, length), q)
            a = b + 1
    return sorted((a, length, q) for (a, length), q in found.items())


def collapsed(words, runs):
    gone = {i for a, length, q in runs for i in range(a + q, a + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(dice):
    """Words over a small alphabet with stretches that repeat."""
    words = []
    for _ in range(dice.randrange(1, 9)):
        part = [dice.choice("abc" if dice.random() < 0.5 else "abcdefghijklmnopq") for _ in range(dice.randrange(1, 40))]
        words += (part * dice.randrange(1, 9))[: dice.randrange(1, 300)]
    return words


def test_runs_equal_brute_force(spark):
    dice = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "x y " * 4, "é 漢 " * 900, "same words again\n" * 700, "b" * 50_000]
    texts += [dice.choice((" ", "\n", " \t")).join(looping(dice)) for _ in range(500)]
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "TEXT")
    rows = {r.doc_id: r for r in period_runs.period_runs(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        wanted = runs_of(words) if len(words) < 3000 else [(0, len(words), len(set(words)))]
        assert [tuple(r) for r in rows[k].runs] == wanted, k
        assert rows[k].collapsed == collapsed(words, wanted), k
    assert period_runs.period_runs(docs.limit(0)).count() == 0


def test_block_convolution_counts_mismatches():
    dice = np.random.default_rng(3)
    blocks, windows = dice.integers(0, period_runs.PRIME, (5, 8)), dice.integers(0, period_runs.PRIME, (5, 16))
    windows[2, 3:11] = blocks[2]
    wanted = [[sum((int(x) - int(y)) ** 2 for x, y in zip(b, w[k : k + 8])) % period_runs.PRIME for k in range(8)] for b, w in zip(blocks, windows)]
    found = period_runs.mismatches(blocks.astype(np.uint64), windows.astype(np.uint64))
    assert found.tolist() == wanted and found[2, 3] == 0


def phrases_by_hand(rows, least, inside, top):
    """Collocations counted with dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts[lang][tuple(words[k : k + size])] += 1
    out = []
    for lang, own in counts.items():
        good = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in good.items():
            longer = [b for q, b in good.items() if len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q)))]
            if any(100 * b >= inside * a for b in longer):
                continue
            score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard", [1500, 16 << 20])
def test_collocations_equal_counting_by_hand(spark, monkeypatch, shard):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard)
    dice = random.Random(8)
    words = ["New", "york", "city", "é", "漢", "the", "of", "end", "a b", "THE"]
    stock = ["new york city hall", "once upon a time", "rare pair", "of the end of the"]
    rows = [(None, None), ("en", ""), ("en", " ,. \n"), (None, "one two " * 40), ("fr", "a a a a a a a " * 9), ("", "no name " * 9)]
    for _ in range(400):
        text = "".join((dice.choice(stock) if dice.random() < 0.3 else dice.choice(words)) + dice.choice((" ", " ", "  ", "\t", ", ", ".", "\r\n")) for _ in range(dice.randrange(30)))
        rows.append((dice.choice(("en", "fr", None, "und")), text))
    rows += rows[-5:]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = sorted(tuple(r) for r in collocations.collocations(docs, least=8, top=60).collect())
    assert found == phrases_by_hand(rows, 8, 80, 60)
    assert collocations.collocations(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")


def test_token_files_hold_the_ids_of_whole_texts(spark, tmp_path, tokenizer_file):
    from tokenizers import Tokenizer

    dice = random.Random(11)
    texts = [None, "", " \n", "One word", "One word", "é漢😀 é x y​z", "</s> <s> <unk> [MASK] <|end|>", "a\x00b \x1c c", "x" * 20_000, "don't stop; 3.14!"]
    texts += ["<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>b", "U.S. e.g., IT'S end.) 'Tis É. é. A\u0301. a,b;c", "END end. End, <|StartOfText|>"]
    texts += [" ".join(dice.choice(("river", "Stone", "naïve", "42", "end.", "(walks)")) for _ in range(dice.randrange(200))) for _ in range(300)]
    ids = [5 * k - 40 for k in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, tokenizer_file)

    whole = Tokenizer.from_file(tokenizer_file)
    wanted = [whole.encode(text or "", add_special_tokens=False).ids + [token_files.END] for text in texts]
    rows = {r.doc_id: r for r in spark.read.parquet(path).collect()}
    assert [rows[k].ids for k in ids] == wanted
    stream = [x for own in wanted for x in own]
    starts = np.cumsum([0] + [len(x) for x in wanted])
    places = {r.doc_id: r for r in token_files.token_positions(spark, path).collect()}
    assert [places[k].start for k in ids] == starts[:-1].tolist()

    first, last = int(starts[20]) + 3, int(starts[60]) + 1
    part = sorted(token_files.tokens_between(spark, path, first, last).collect(), key=lambda r: r.start)
    assert [x for r in part for x in r.ids] == stream[first:last]
    assert part[0].start == first


def test_token_files_have_the_layout_they_promise(spark, tmp_path, tokenizer_file):
    docs = spark.range(5000).selectExpr("id as doc_id", "repeat('some words here ', 20) as text")
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, tokenizer_file)
    for name in glob.glob(f"{path}/*.parquet"):
        group = pq.ParquetFile(name).metadata.row_group(0)
        columns = {group.column(k).path_in_schema.split(".")[0]: group.column(k) for k in range(group.num_columns)}
        assert "RLE_DICTIONARY" in columns["ids"].encodings
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "RLE_DICTIONARY" not in columns["doc_id"].encodings
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())


def test_token_files_of_repeated_missing_and_no_documents(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([(None, "b"), (3, "b b"), (3, "a"), (3, "a"), (None, None)], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "odd"), tokenizer_file)
    rows = token_files.token_positions(spark, str(tmp_path / "odd")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 3, 3, 3]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    token_files.write_tokens(docs.limit(0), str(tmp_path / "none"), tokenizer_file)
    assert token_files.token_positions(spark, str(tmp_path / "none")).count() == 0


def test_words_known_from_earlier_texts_are_not_encoded_again(tokenizer_file):
    from chatlens.llm.bpe import loaded_tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        source = file.read()
    known, asked = token_files._known_words(source, token_files.END), []
    encode = known.encode
    known.encode = lambda words: asked.extend(words) or encode(words)
    try:
        for text in ("morning quxzzle tea", "tea quxzzle evening"):
            data = np.frombuffer(text.encode(), np.uint8)
            ids, bounds = token_files._known_words(source, token_files.END).ids(data, np.array([0, len(data)]))
            assert ids.tolist() == loaded_tokenizer(source).encode(text, add_special_tokens=False).ids + [token_files.END]
            assert bounds.tolist() == [0, len(ids)]
    finally:
        known.encode = encode
    assert asked.count("quxzzle") == asked.count("tea") == 1


def test_the_tokenizer_gets_few_words_at_once_and_is_loaded_once(tokenizer_file, monkeypatch):
    from chatlens.llm import bpe

    with open(tokenizer_file, encoding="utf-8") as file:
        source = file.read()
    assert bpe.loaded_tokenizer(source) is bpe.loaded_tokenizer(source)
    words = [f"w{k}" for k in range(25)]
    whole = bpe.word_encoder(source)(words)
    monkeypatch.setattr(bpe, "ENCODED", 4)
    parts = bpe.word_encoder(source)(words)
    assert all((a == b).all() for a, b in zip(whole, parts))
    assert [whole[0][a:b].tolist() for a, b in zip(whole[1], whole[1][1:])] == [bpe.loaded_tokenizer(source).encode(w, add_special_tokens=False).ids for w in words]
    assert bpe.word_encoder(source)([])[1].tolist() == [0]
