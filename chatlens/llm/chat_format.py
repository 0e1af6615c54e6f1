"""Chat formatting: many record layouts to one list of turns, then to one training text.

A layout is recognised by its fingerprint, a hash of the nested field paths that its mapping
reads. The fingerprint picks a declared mapping from ``LAYOUTS``, or from ``ROW_LAYOUTS`` for
tables with one row per turn; no field is guessed from its content. The template
marks every turn, and control strings inside texts are escaped so that reading the formatted
text back gives exactly the turns that went in. The loss mask covers what assistants say.

Defined results: a null text is empty; a null role is written as an empty role; turns are
ordered by turn number, then role, then text, nulls first; a record of an unknown layout has
a null list of turns; fields that a mapping does not read do not matter to it; a record that
fits several layouts has the first of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"

#: Turn roles under the names that common layouts give them.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _named(list_path: str, role: str, text: str) -> Column:
    rows = F.try_variant_get("record", list_path, f"array<struct<{role}: string, {text}: string>>")
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return F.transform(
        rows, lambda turn: F.struct(F.coalesce(names[turn[role]], turn[role]).alias("role"), turn[text].alias("text"))
    )


def _pair(prompt: Column, answer: str) -> Column:
    said = lambda role, text: F.struct(F.lit(role).alias("role"), text.alias("text"))
    return F.array(said("user", prompt), said("assistant", F.try_variant_get("record", f"$.{answer}", "string")))


def _instruction() -> Column:
    task, data = (F.try_variant_get("record", f"$.{x}", "string") for x in ("instruction", "input"))
    return F.when(F.length(data) > 0, F.concat(F.coalesce(task, F.lit("")), F.lit("\n\n"), data)).otherwise(task)


def _text(path: str) -> Column:
    return F.try_variant_get("record", path, "string")


#: Field paths of each known layout, and how its record becomes turns. The first that fits holds,
#: so a layout stands before those that need only a part of its fields.
LAYOUTS = {
    "messages": (("messages[].content", "messages[].role"), lambda: _named("$.messages", "role", "content")),
    "conversations": (("conversations[].from", "conversations[].value"), lambda: _named("$.conversations", "from", "value")),
    "prompt and response": (("prompt", "response"), lambda: _pair(_text("$.prompt"), "response")),
    "prompt and completion": (("completion", "prompt"), lambda: _pair(_text("$.prompt"), "completion")),
    "question and answer": (("answer", "question"), lambda: _pair(_text("$.question"), "answer")),
    "instruction with input": (("input", "instruction", "output"), lambda: _pair(_instruction(), "output")),
    "instruction": (("instruction", "output"), lambda: _pair(_text("$.instruction"), "output")),
}
#: Columns of each known table with one row per turn: its conversation, and what a turn is
#: ordered by, who speaks and what is said.
ROW_LAYOUTS = {
    "turns": (("conv_id", "role", "text", "turn"), lambda: (F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text"))),
}


def fingerprint(paths: tuple[str, ...]) -> str:
    """A layout's fingerprint: a hash of its sorted field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _has(path: str) -> Column:
    """Whether a record has a field: ``a``, or ``a[].b`` for ``b`` in an item of the list ``a``."""
    outer, _, inner = path.partition("[].")
    if not inner:
        return F.try_variant_get("record", f"$.{outer}", "variant").isNotNull()
    items = F.try_variant_get("record", f"$.{outer}", "array<variant>")
    return F.exists(items, lambda item: F.try_variant_get(item, f"$.{inner}", "variant").isNotNull())


def _mark(paths: tuple[str, ...]) -> Column:
    """The fingerprint of those of the paths that a record has."""
    return F.sha2(F.concat_ws("\n", *(F.when(_has(path), path) for path in sorted(paths))), 256)


def turns_of_json(records: DataFrame, column: str = "json") -> DataFrame:
    """Add ``layout`` and ``turns`` to JSON records whose layouts differ from row to row.

    Unreadable JSON and unknown layouts give null for both."""
    known = records.withColumn("record", F.try_parse_json(column))
    fits = (F.when(_mark(paths) == fingerprint(paths), layout) for layout, (paths, _) in LAYOUTS.items())
    known = known.withColumn("layout", F.coalesce(*fits))
    turns = F.lit(None).cast(TURNS)
    for layout, (_, mapping) in LAYOUTS.items():
        turns = F.when(F.col("layout") == layout, mapping().cast(TURNS)).otherwise(turns)
    return known.withColumn("turns", turns).drop("record")


def turns_of_rows(rows: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turns) from a table with one row per turn."""
    fits = (
        mapping for paths, mapping in ROW_LAYOUTS.values() if fingerprint(tuple(set(paths) & set(rows.columns))) == fingerprint(paths)
    )
    mapping = next(fits, None)
    if mapping is None:
        known = " or ".join(", ".join(paths) for paths, _ in ROW_LAYOUTS.values())
        raise ValueError(f"the table needs the columns {known}; it has {', '.join(rows.columns)}")
    key, order, role, text = mapping()
    turn = F.struct(order.alias("turn"), role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return rows.groupBy(key.alias("conv_id")).agg(
        F.transform(ordered, lambda one: F.struct(one["role"].alias("role"), one["text"].alias("text"))).alias("turns")
    )


START, MIDDLE, END = "<|turn|>", "<|says|>", "<|done|>"
#: Strings that steer some chat template; none of them appears unescaped inside a text.
CONTROLS = (
    START, MIDDLE, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
# An escaped control string has a backslash after its first character; one that already had
# backslashes there gets one more, so taking one away restores every text.
_ADD = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_TAKE = re.compile("|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    return _ADD.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return _TAKE.sub(lambda found: found[0][0], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The formatted text, and start and end of each assistant text in it, one after another."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == "assistant":
            spans += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns = (turn.removeprefix(START).split(MIDDLE) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def under_loss(formatted: str, spans: list[int]) -> str:
    """What the loss mask covers, as it was said."""
    return "".join(unescape(formatted[a:b]) for a, b in zip(spans[::2], spans[1::2]))


def format_turns(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Columns ``key``, ``formatted`` and ``loss_spans`` (start and end offsets in characters,
    alternating) of conversations with a ``turns`` column."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [render([(t["role"] or "", t["text"] or "") for t in ([] if turns is None else turns)]) for turns in batch["turns"]]
            yield pd.DataFrame({key: batch[key], "formatted": [x[0] for x in done], "loss_spans": [x[1] for x in done]})

    schema = T.StructType([conversations.schema[key], T.StructField("formatted", T.StringType()), T.StructField("loss_spans", T.ArrayType(T.LongType()))])
    return conversations.select(key, "turns").mapInPandas(run, schema)


def digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and digests of what the formatted texts say, all read back from them."""

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for one, text, spans in zip(batch[key], batch["formatted"], batch["loss_spans"]):
                turns, loss = read_back(text), under_loss(text, spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((one, len(turns), sha(said), len(loss), sha(loss), len(text)))
            yield pd.DataFrame(rows, columns=[key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema[key].dataType.simpleString()
    return formatted.mapInPandas(
        run, f"{key} {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
