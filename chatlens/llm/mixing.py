"""Mixing sources to target weights by iterative proportional fitting.

The tokens of all documents are summed by cell, one for each source, language and topic that
occur together. Raking scales the cells until the shares of every source, every language and
every topic match their targets at once. How often a document is drawn follows from how much
its cell grew or shrank. Rare values can need more tokens than they have, so a document can be
drawn more than once; the sample then has both the wanted number of tokens and the target shares.

Defined results: null sources, languages and topics are values of their own; a document without
text has one token, so it can be drawn; rows that are repeated share one fate; if no mix meets
all targets, raking ends where another round no longer brings the shares closer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.stored import stored

DIMENSIONS = ("source", "lang", "topic")
#: Below 1, rare values get a larger share than they have; 1 would leave the mix as it is.
POWER = 0.7
#: Share of all tokens that the sample keeps.
KEEP = 0.8
TOLERANCE = 1e-3
#: Cells up to which their weights are sent to every task; more are joined by shuffling.
SMALL = 100_000
#: Cells that one task scales; more tasks would each write a tiny file every round.
CELLS_PER_TASK = 500_000


def text_form() -> Column:
    """A topic for tables that have none: the form of the text."""
    text = F.col("text")
    return (
        F.when(text.isNull(), "none").when(F.instr(text, " | ") > 0, "table").when(F.length(text) < 400, "note")
        .when(F.length(text) < 4000, "article").otherwise("long read")
    )


def tokens() -> Column:
    """About four bytes make a token."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4), F.lit(1)).cast("double")


def tempered(cells: DataFrame, dimension: str, power: float = POWER) -> DataFrame:
    """Target shares of one dimension: its present shares raised to ``power``."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    whole = sums.agg(F.sum("part").alias("whole"))
    return sums.join(F.broadcast(whole)).select(dimension, (F.col("part") / F.col("whole")).alias("target"))


def raked(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Cells with ``weight``, the tokens that each should have: they add up to the targets' shares."""
    total, number = cells.agg(F.sum("tokens"), F.count("*")).first()
    total, tasks = total or 0.0, 1 + number // CELLS_PER_TASK
    for name, target in targets.items():
        cells = _same(cells, target.withColumnRenamed("target", f"target_{name}"), [name])
    cells = stored(cells.withColumn("weight", F.col("tokens")).coalesce(tasks))
    before = None
    while True:
        for name in targets:
            sums = cells.groupBy(name).agg(F.sum("weight").alias("now"))
            cells = _same(cells, sums, [name]).withColumn("weight", F.col("weight") * F.col(f"target_{name}") * total / F.col("now")).drop("now")
        # A table read back has a new size estimate; a checkpoint would multiply the old ones each round.
        cells = stored(cells.coalesce(tasks))
        off = 0.0
        for name in targets:
            gaps = cells.groupBy(name).agg(F.abs(F.sum("weight") / (F.first(f"target_{name}") * total) - 1).alias("gap"))
            off = max(off, gaps.agg(F.max("gap")).first()[0] or 0.0)
        if off < TOLERANCE or before is not None and off > 0.99 * before:
            return cells
        before = off


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
    """Inner join on equal values, where null equals null."""
    right = right.select(*(F.col(c).alias(f"_{c}") if c in names else F.col(c) for c in right.columns))
    match = F.lit(True)
    for name in names:
        match = match & left[name].eqNullSafe(right[f"_{name}"])
    return left.join(right, match).drop(*(f"_{name}" for name in names))


def mixed(docs: DataFrame, topic: Column | None = None, keep: float = KEEP, power: float = POWER) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``weight`` (how much its cell should grow), ``draws``
    (how often the document is drawn on average), ``copies`` (how often it is drawn), ``chance``
    (that it is drawn at all) and ``sampled``. Columns of these names are replaced."""
    rows = docs.withColumns({"topic": text_form() if topic is None else topic, "tokens": tokens()})
    cells = stored(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    cells = raked(cells, {name: tempered(cells, name, power) for name in DIMENSIONS}).select(*DIMENSIONS, "tokens", "weight")
    grown = cells.select(*DIMENSIONS, (F.col("weight") / F.col("tokens")).alias("weight"))
    grown = F.broadcast(grown) if cells.count() <= SMALL else grown
    draws = F.col("weight") * keep
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    copies = (F.floor("draws") + (draw < F.col("draws") - F.floor("draws")).cast("int")).cast("int")
    rows = _same(rows.drop("weight", "draws", "copies", "chance", "sampled"), grown, list(DIMENSIONS)).withColumn("draws", draws)
    return rows.withColumns({"copies": copies, "chance": F.least(F.lit(1.0), "draws")}).withColumn("sampled", F.col("copies") > 0)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight in the target mix, and how often it is drawn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mixed(docs).select("doc_id", *DIMENSIONS, "tokens", "weight", "draws", "copies", "chance", "sampled")


def sampled_documents(docs: DataFrame) -> DataFrame:
    """The documents of the target mix, unchanged, each as often as it is drawn."""
    rows = docs.select(F.struct("*").alias("_document"), "doc_id", "text", "source", "lang")
    drawn = mixed(rows).where("sampled").select("_document", F.explode(F.sequence(F.lit(1), "copies")))
    return drawn.select("_document.*")
