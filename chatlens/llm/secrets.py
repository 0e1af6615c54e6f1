"""Secret scans: strings that could be credentials, judged by a random forest.

A scan for credentials finds every long string, strings of any length after words such as
password, key or token, passwords in URLs, and whole private keys. Most are something else:
checksums, identifiers, file names, prose. The forest learns from labelled findings which are real.
It looks at the string (length, changes between kinds of characters, how much of it common
words cover), at the words before and after it, and at the path of its document.

``example_findings`` makes labelled findings to start with; reviewed findings with the same
columns can be added or take their place.

Defined results: null and empty texts have no findings; a null path counts as empty; a string
that occurs several times is one finding per occurrence; findings can overlap, as a long string
inside a longer value does, and what any of them covers is replaced; texts without secrets stay as they are.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A long string. It ends before = unless that pads it, so ``NAME=value`` is two strings.
LONG = re.compile(r"[A-Za-z0-9+/_\-]{16,}(?:={1,2}(?![\w+/=\"'\-]))?")
NAMES = ("key", "token", "secret", "passw", "pwd", "auth", "bearer", "credential", "login")
#: A word that names a credential, with the quote behind it.
NAMED = re.compile(rf"(?i)(?<![\w\-])[\w\-]*?(?:{'|'.join(NAMES)})[\w\-]*+[\"']?+")
ASSIGNS = re.compile(r"\s*[=:]")
BETWEEN = r"(?:\s*[=:]\s*|\s+is\s+|\s+)"
#: The value behind such a word: in quotes, or up to a blank.
QUOTED = re.compile(rf"{BETWEEN}(?:\"([^\"\n]+)\"|'([^'\n]+)')")
BARE = re.compile(rf"{BETWEEN}[\"']?([^\s\"'<>]*[^\s\"'<>.,;:)])")
#: The password of a URL, and a whole private key.
URL = re.compile(r"://[^\s/:@\"'<>]*+:([^\s/@\"'<>]++)@")
PRIVATE = re.compile(r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----)")
#: What directly precedes a value that is assigned to a credential's name, and to a password's.
ASSIGNED = re.compile(rf"(?i)(?:{'|'.join(NAMES)})[\w\-]*[\"']?\s*[=:]\s*[\"']?$")
IN_URL = re.compile(r"://[^\s/:@]*:$")
PASSWORD = re.compile(r"(?i)(?:passw|pwd)[\w\-]*[\"']?(?:\s*[=:]\s*|\s+is\s+)[\"']?$")
#: How the keys of well-known services start.
PREFIX = re.compile(r"-----BEGIN|AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-|glpat-")
#: Values that stand for a credential without being one.
STAND_IN = re.compile(r"(?i)(?:none|null|true|false|required|optional|missing|wrong|hidden|string|str|your.*|[x*.]+|[$%{\[(].*)$")
REDACTED = "[SECRET]"
#: Words that speak for a credential, and words that speak for some other long string.
FOR = re.compile(r"(?i)key|token|secret|passw|pwd|auth|bearer|credential|login")
AGAINST = re.compile(r"(?i)commit|sha|md5|checksum|digest|hash|uuid|revision|build|version|file|image|order|invoice|ticket|example|sample")
SAMPLE_PATH = re.compile(r"(?i)test|example|fixture|sample|docs?/|mock|vendor|lock")
#: Common parts of names that people choose.
WORDS = re.compile(
    r"(?i)account|address|backup|button|client|config|content|data|default|document|error|example|file|image|index|item|"
    r"label|list|main|manager|message|model|module|name|number|order|page|product|project|report|request|response|result|"
    r"sample|server|service|session|status|string|system|table|test|text|time|title|type|update|user|value|version|view"
)
AROUND = 40


def described(value: str, before: str, after: str, path: str) -> list[float]:
    """What the forest sees of one finding."""
    n = len(value)
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value]
    common = sum(len(word) for word in WORDS.findall(value))
    return [
        n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        common / n,
        *(kinds.count(kind) / n for kind in range(4)),
        len(set(value)) / n,
        float(all(c in "0123456789abcdefABCDEF-" for c in value)),
        float(value.count("-")),
        float(bool(FOR.search(before))),
        float(bool(AGAINST.search(before))),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(after[:1] in ("\"", "'")),
        float(bool(SAMPLE_PATH.search(path))),
        float(bool(ASSIGNED.search(before))),
        float(bool(PASSWORD.search(before))),
        float(bool(PREFIX.match(value))),
        float(bool(STAND_IN.match(value))),
        float(after[:1] == "="),
        float(bool(IN_URL.search(before)) and after[:1] == "@"),
    ]


@dataclass
class Forest:
    """Trees as parallel arrays: feature (-1 in a leaf), threshold, left and right child, and the
    share of secrets."""

    trees: list[tuple[np.ndarray, ...]]

    def chance(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, limit, left, right, share in self.trees:
            node = np.zeros(len(rows), dtype=np.int64)
            while (inner := feature[node] >= 0).any():
                at = np.flatnonzero(inner)
                own = node[at]
                node[at] = np.where(rows[at, feature[own]] <= limit[own], left[own], right[own])
            total += share[node]
        return total / len(self.trees)


def train(rows: np.ndarray, secret: np.ndarray, trees: int = 40, depth: int = 9, seed: int = 5) -> Forest:
    """Grow each tree on a bootstrap of the findings, with a random few features at each split."""
    dice = np.random.default_rng(seed)

    def grow() -> tuple[np.ndarray, ...]:
        nodes: list[list[float]] = []

        def split(own: np.ndarray, level: int) -> int:
            number, share = len(nodes), float(secret[own].mean())
            nodes.append([-1, 0.0, 0, 0, share])
            if level == depth or share in (0.0, 1.0) or len(own) < 4:
                return number
            best = (share * (1 - share) * len(own) - 1e-9, -1, 0.0)
            for feature in dice.choice(rows.shape[1], size=4, replace=False):
                order = own[np.argsort(rows[own, feature], kind="stable")]
                value, hits = rows[order, feature], np.cumsum(secret[order])
                n = np.arange(1, len(order))
                left, right = hits[:-1] / n, (hits[-1] - hits[:-1]) / (len(order) - n)
                mixed = left * (1 - left) * n + right * (1 - right) * (len(order) - n)
                mixed[value[1:] == value[:-1]] = np.inf
                k = int(mixed.argmin())
                if mixed[k] < best[0]:
                    best = (float(mixed[k]), int(feature), float((value[k] + value[k + 1]) / 2))
            if best[1] >= 0:
                under = rows[own, best[1]] <= best[2]
                nodes[number][:2] = best[1:]
                nodes[number][2] = split(own[under], level + 1)
                nodes[number][3] = split(own[~under], level + 1)
            return number

        split(dice.integers(0, len(rows), len(rows)), 0)
        made = np.array(nodes)
        return made[:, 0].astype(int), made[:, 1], made[:, 2].astype(int), made[:, 3].astype(int), made[:, 4]

    return Forest([grow() for _ in range(trees)])


def example_findings(number: int = 6000, seed: int = 9) -> list[tuple[str, str, str, str, bool]]:
    """Made-up findings (value, before, after, path, secret) to start a forest with. None of
    the values was ever a credential."""
    dice = random.Random(seed)
    some = lambda letters, n: "".join(dice.choices(letters, k=n))
    upper, mixed_, hexa = string.ascii_uppercase + string.digits, string.ascii_letters + string.digits, "0123456789abcdef"
    word = lambda: dice.choice("account backup client config image index manager message order report server session update user value version".split())
    prose = lambda: " ".join(some("etaoinshrdlu", dice.randint(2, 9)) for _ in range(dice.randint(1, 5))) + " "
    ask = lambda: dice.choice(("token", "api_key", "secret", "password", "auth", "access_key", "Authorization: Bearer"))
    tell = lambda: dice.choice(("commit", "sha256", "md5", "checksum", "uuid", "digest", "build", "revision", "file", "order"))
    name = lambda: (lambda n: dice.choice((n, n.upper(), f"DB_{n.upper()}")))(dice.choice(("password", "passwd", "pwd")))
    key = lambda: (lambda n: dice.choice((n, n.upper())))(dice.choice(("token", "api_key", "secret", "auth_token", "access_key")))
    set_ = lambda: dice.choice(("=", " = ", ": ", '="', ' = "', '": "'))
    url = lambda: f"{dice.choice(('https', 'postgres', 'redis', 'amqp'))}://{dice.choice((word(), ''))}:"
    quoted = lambda before, after=" ": "\"" if before.endswith("\"") else after
    put = lambda value, before: (value, before, quoted(before))
    letters = "etaoinshrdlucmpgbfwykv"
    real = (
        lambda: ("AKIA" + some(upper, 16), dice.choice((prose(), f"{prose()}{ask()} = \"")), dice.choice((" ", "\""))),
        lambda: (some(hexa, dice.choice((32, 40, 64))), f"{prose()}{ask()} {dice.choice('=:')} {dice.choice((chr(34), ''))}", dice.choice(("\"", " "))),
        lambda: (some(mixed_ + "+/", dice.randint(24, 64)), f"{prose()}{ask()}{dice.choice(('=', ': ', ' '))}", " "),
        lambda: (dice.choice(("ghp_", "sk-", "xoxb-", "glpat-")) + some(mixed_, dice.randint(20, 40)), prose(), " "),
        lambda: (some(mixed_, dice.randint(28, 48)), prose(), " "),
        lambda: ("AKIA" + some(string.ascii_uppercase, 16), prose(), " "),
        lambda: (some(string.ascii_letters, dice.randint(20, 48)), f"{prose()}{key()}{set_()}", " "),
        lambda: put(some(mixed_ + "!@#$%*", dice.randint(6, 15)), f"{prose()}{dice.choice((name, key))()}{set_()}"),
        lambda: put(some(letters, dice.randint(4, 9)) + some(string.digits, dice.randint(1, 4)) + dice.choice(("", "!")), f"{prose()}{name()}{dice.choice((set_(), ' is '))}"),
        lambda: put(some(letters, dice.randint(5, 15)), f"{prose()}{name()}{set_()}"),
        lambda: put(some(string.digits, dice.randint(4, 10)), f"{prose()}{name()}{set_()}"),
        lambda: (dice.choice((some(letters, dice.randint(5, 12)), some(mixed_ + "!$%", dice.randint(6, 24)))), f"{prose()}{url()}", f"@{word()}"),
        lambda: (f"-----BEGIN {(kind := dice.choice(('', 'RSA ', 'EC ')))}PRIVATE KEY-----\n{some(mixed_ + '+/', dice.randint(100, 1600))}\n-----END {kind}PRIVATE KEY-----", prose(), "\n"),
    )
    other = (
        lambda: (some(hexa, dice.choice((32, 40, 64))), f"{prose()}{tell()} {dice.choice(('', '= ', ': '))}", " "),
        lambda: ("-".join(some(hexa, n) for n in (8, 4, 4, 4, 12)), dice.choice((prose(), f"{tell()} ", "id = ")), " "),
        lambda: ("_".join(word() for _ in range(3)) + some(string.digits, 2), dice.choice((prose(), f"{ask()} = ")), " "),
        lambda: ("/".join((word(), word(), word() + some(string.digits, 3))), prose(), "."),
        lambda: (some(string.digits, dice.randint(16, 24)), prose(), " "),
        lambda: (some("etaoinshrdlu", dice.randint(16, 26)) + some(string.digits, 1), prose(), " "),
        lambda: ("-".join((some("2", 1) + some(string.digits, 3), word(), word(), some(string.digits, 2))), prose(), " "),
        lambda: (dice.choice("x0A") * dice.randint(16, 40) + "1", f"{ask()} = \"", "\""),
        lambda: (some(letters, dice.randint(1, 14)), f"{prose()}{dice.choice((name, key))()}{dice.choice((' ', ' is '))}", dice.choice((" ", ".", ","))),
        lambda: (dice.choice("=:"), f"{prose()}{dice.choice((name, key))()} ", " "),
        lambda: put(word(), f"{prose()}{key()}{set_()}"),
        lambda: put(dice.choice(("None", "null", "required", "********", "xxxx", "${SECRET}", "%s", "your-own")), f"{prose()}{dice.choice((name, key))()}{set_()}"),
        lambda: (dice.choice((str, str.capitalize, str.upper))(some(letters, dice.randint(16, 30))), prose(), dice.choice((" ", ".", ","))),
        lambda: (dice.choice("_-/").join(word() for _ in range(dice.randint(3, 5))), prose(), dice.choice((" ", "."))),
        lambda: ("".join(word().capitalize() for _ in range(dice.randint(3, 5))), prose(), dice.choice((" ", "("))),
        lambda: (dice.choice("-_/+") * dice.randint(16, 60), prose(), " "),
        lambda: (dice.choice(("None", "xxxx", "********", "${SECRET}", "%s", "your-own")), f"{prose()}{url()}", f"@{word()}"),
        lambda: ("_".join((word(), word(), key())).upper(), dice.choice((prose(), "export ")), "=" + some(mixed_, 20)),
    )
    out = []
    for k in range(number):
        secret = k % 2 == 0
        value, before, after = dice.choice(real if secret else other)()
        path = dice.choice(("", word(), f"src/{word()}")) if secret or dice.random() < 0.7 else f"tests/{word()}"
        out.append((value, before, after, path, secret))
    return out


def trained(findings: list[tuple[str, str, str, str, bool]] | None = None) -> Forest:
    """A forest from labelled findings (value, before, after, path, secret)."""
    findings = findings or example_findings()
    return train(np.array([described(*x[:4]) for x in findings]), np.array([x[4] for x in findings], dtype=float))


def _values(text: str) -> set[tuple[int, int]]:
    """Places of the values behind words that name credentials. A bare value ends before the next
    such word that is given a value, so no part of a text is read for more than one of them."""
    spans, stop = set(), len(text)
    for end, start in [(match.end(), match.start()) for match in NAMED.finditer(text)][::-1]:
        if found := QUOTED.match(text, end) or BARE.match(text, end, stop):
            spans.add(found.span(found.lastindex))
        if ASSIGNS.match(text, end):
            stop = start - (text[start - 1 : start] in ("&", "?", ";", ",", "|"))
    return spans


def _found(text: str, path: str) -> tuple[list[tuple[int, int]], list[list[float]]]:
    """Places of all candidates of a text, and what the forest sees of them."""
    spans = {match.span() for match in LONG.finditer(text)}
    spans |= {match.span(1) for kind in (URL, PRIVATE) for match in kind.finditer(text)}
    folded = text.casefold()
    if any(name in folded for name in NAMES):
        spans |= _values(text)
    places = sorted(spans)
    return places, [described(text[a:b], text[max(0, a - AROUND) : a], text[b : b + AROUND], path) for a, b in places]


def findings(docs: DataFrame, forest: Forest, path: Column | None = None) -> DataFrame:
    """Every candidate of every text (doc_id, text): where it starts, its length, the chance that
    it is a secret, and the verdict."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, spans, rows = [], [], []
            for k, (text, place) in enumerate(zip(batch["text"].to_pylist(), batch["path"].to_pylist())):
                own, seen = _found(text or "", place or "")
                owner += [k] * len(own)
                spans += own
                rows += seen
            chance = forest.chance(np.array(rows)) if rows else np.zeros(0)
            at = np.array(spans, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner, pa.int64())), pa.array(at[:, 0]), pa.array(at[:, 1] - at[:, 0]), pa.array(chance), pa.array(chance >= 0.5)],
                names=["doc_id", "start", "length", "chance", "is_secret"],
            )

    rows = docs.select("doc_id", "text", (F.lit("") if path is None else path.cast("string")).alias("path"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, chance double, is_secret boolean")


def without_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """The same documents with every secret replaced by ``REDACTED``; ``n_chars``, where the
    table has it, follows the text."""

    @F.pandas_udf("string")
    def clean(texts, paths):
        def one(text: str | None, path: str | None) -> str | None:
            spans, rows = _found(text or "", path or "")
            if not rows:
                return text
            parts, at = [], 0
            for (a, b), chance in zip(spans, forest.chance(np.array(rows))):
                if chance >= 0.5:
                    parts += [text[at:a], REDACTED] if a >= at else []
                    at = max(at, b)
            return "".join(parts) + text[at:]

        return texts.combine(paths, one)

    path = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    out = docs.withColumn("text", clean("text", path))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """All strings in the documents that could be secrets, each with the forest's verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return findings(docs, trained(), F.col("source"))
