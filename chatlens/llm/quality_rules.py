"""Quality rules: a learned decision list over text statistics, in Spark expressions only.

``text_statistics`` measures every whole text. ``learn_rules`` reads labelled statistics and
learns an ordered list of rules by sequential covering: each rule is a conjunction of
thresholds that is grown condition by condition on one part of the rows, pruned on the other,
and accepted only if it is precise there; the rows it covers are then set aside and the next
rule is learned. ``verdict`` turns the list into one ordered conditional expression.

Defined results: a null text counts as empty; an empty text has zero words and fails the base
rule; without rows of both labels the learned list is empty and only the base rule decides;
rows whose label is null or neither 0 nor 1 are left out of the learning. Columns of the
input other than the text pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")

#: What the rules look at: shares, so that a threshold means the same for short and long texts.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "double(n_words)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, text: str = "text", drop_text: bool = True) -> DataFrame:
    """Add the columns of ``STATISTICS``, each over the whole text.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
    carriage return. ``n_repeat_words`` counts the words inside five-word windows that occur
    at least twice in the text, the first occurrence included."""
    body = F.coalesce(F.col(text), F.lit(""))
    removed = lambda pattern: F.length(F.regexp_replace(body, pattern, "")).cast("long")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = (
        docs.withColumn("_words", F.array_remove(F.split(body, BLANK), ""))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", removed(BLANK))
        .withColumn("n_symbols", removed(r"[^#*$%&|<>]+"))
        .withColumn("n_capitals", removed(r"[^A-Z]+"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_windows", _windows())
        .withColumn("n_repeat_words", _words_in_repeats())
    )
    return out.drop("_words", "_lines", "_hashes", "_windows", *([text] if drop_text else []))


def _windows() -> Column:
    """A hash of every five-word window, in order."""
    word = lambda at, k: F.get("_hashes", at + F.lit(k))
    starts = F.sequence(F.lit(0), F.size("_hashes") - WINDOW)
    hashed = F.transform(starts, lambda at: F.xxhash64(*(word(at, k) for k in range(WINDOW))))
    return F.when(F.size("_hashes") >= WINDOW, hashed).otherwise(F.array().cast("array<long>"))


def _words_in_repeats() -> Column:
    """Length of the union of all windows that occur twice: sort windows with their places,
    keep those equal to a neighbour, and add up how far each kept window reaches alone."""
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    equal = lambda all_, one, at: F.coalesce(F.get(all_, at)["h"] == one["h"], F.lit(False))
    places = lambda s: F.sort_array(
        F.transform(
            F.filter(s, lambda one, j: equal(s, one, j - 1) | equal(s, one, j + 1)), lambda one: one["i"]
        )
    )
    reach = lambda p: F.aggregate(
        F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, one: total + one,
    )
    # A one-element array binds a value that the expression needs several times.
    bind = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    return F.when(repeats, bind(bind(placed, places), reach)).otherwise(F.lit(0)).cast("long")


def base_failed() -> Column:
    """Under ten words, or over a fifth of the words inside repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn_rules(
    labelled: DataFrame,
    label: str = "quality",
    max_conditions: int = 3,
    bins: int = 24,
    min_precision: float = 0.9,
    min_cover: float = 0.002,
) -> list[Rule]:
    """Rules that find label 0 among texts that pass the base rule. ``labelled`` has the columns
    of ``STATISTICS`` and the label.

    Learning ends when the next rule would cover under ``min_cover`` of the rows or be less
    precise than ``min_precision`` on the rows kept for pruning. Every step is one count over
    all labelled rows; only the counts by feature and bin reach the driver."""
    names = list(FEATURES)
    values = [F.expr(FEATURES[name]).alias(name) for name in names]
    rows = labelled.where(F.col(label).isin(0, 1) & ~base_failed()).withColumn("_grow", F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) != 0)
    cuts = rows.select(values).agg(
        *(F.percentile_approx(name, [k / bins for k in range(1, bins)], 2000).alias(name) for name in names)
    ).first()
    if cuts is None or cuts[0] is None:
        return []
    cuts = {name: sorted(set(cuts[name])) for name in names}
    # Quantiles crowd where most texts lie; even steps between the extremes find rare tails.
    ends = rows.select(values).agg(*(f(name).alias(f"{f.__name__}_{name}") for name in names for f in (F.min, F.max))).first()
    for name in names:
        low, high = ends[f"min_{name}"], ends[f"max_{name}"]
        cuts[name] = sorted({*cuts[name], *(low + (high - low) * k / bins for k in range(1, bins))})

    def bin_of(name: str) -> Column:
        value = F.expr(FEATURES[name])
        return F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut <= value))

    binned = F.array(*(F.struct(F.lit(name).alias("feature"), bin_of(name).alias("bin")) for name in names))
    rows = rows.select(*STATISTICS, F.col(label).alias("_label"), "_grow", binned.alias("_bins")).checkpoint()
    total = rows.count()
    rules: list[Rule] = []
    while True:
        open_rows = rows.where(~_any(rules))
        rule: Rule = ()
        while len(rule) < max_conditions:
            found = _best_condition(open_rows.where(_all(rule) & F.col("_grow")), cuts, min_cover * total / 2)
            if found is None:
                break
            rule += (found[0],)
            if found[1] >= 0.995:
                break
        rule, precision, cover = _pruned(open_rows.where(~F.col("_grow")), rule)
        if not rule or precision < min_precision or cover < max(2, min_cover * total / 3):
            return rules
        rules.append(rule)


def _all(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _any(rules: list[Rule]) -> Column:
    out = F.lit(False)
    for rule in rules:
        out = out | _all(rule)
    return out


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], least: float) -> tuple[Condition, float] | None:
    """The threshold that best separates label 0: precision after it, weighed by how many rows
    of label 0 it keeps."""
    counts = (
        rows.select("_label", F.explode("_bins").alias("b"))
        .groupBy("b.feature", "b.bin").agg(F.sum(1 - F.col("_label")).alias("bad"), F.count("*").alias("n"))
        .collect()
    )
    best, best_score = None, 0.0
    for name, marks in cuts.items():
        own = {row["bin"]: (row["bad"], row["n"]) for row in counts if row["feature"] == name}
        bad, n = (sum(x[k] for x in own.values()) for k in (0, 1))
        below_bad = below_n = 0
        for k, mark in enumerate(marks):
            below_bad, below_n = (x + y for x, y in zip((below_bad, below_n), own.get(k, (0, 0))))
            for above, (b, m) in ((True, (bad - below_bad, n - below_n)), (False, (below_bad, below_n))):
                if m < n and b >= max(3, least) and b / m > bad / n:
                    score = (b / (m + 1)) ** 4 * (b / bad) ** 0.5
                    if score > best_score:
                        best, best_score = (Condition(name, above, float(mark)), b / m), score
    return best


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, float, int]:
    """The shortest beginning of the rule that is about as precise as any on unseen rows."""
    if not rule:
        return (), 0.0, 0
    parts = [rule[: k + 1] for k in range(len(rule))]
    sums = []
    for k, part in enumerate(parts):
        sums += [F.sum(F.when(_all(part), 1 - F.col("_label"))).alias(f"b{k}"), F.sum(F.when(_all(part), 1)).alias(f"n{k}")]
    got = rows.agg(*sums).first()
    scored = [((got[f"b{k}"] or 0) / ((got[f"n{k}"] or 0) + 1), part, got[f"n{k}"] or 0) for k, part in enumerate(parts)]
    most = max(score for score, _, _ in scored)
    score, part, n = next(x for x in scored if x[0] >= most - 0.01)
    return part, score * (n + 1) / max(n, 1), n


def verdict(rules: list[Rule]) -> Column:
    """True for texts to keep: the first rule that matches decides."""
    out = F.when(base_failed(), False)
    for rule in rules:
        out = out.when(_all(rule), False)
    return out.otherwise(True)


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` of every document, by rules learned from the
    labels (doc_id, quality)."""
    statistics = text_statistics(docs.select("doc_id", "text")).checkpoint()
    known = labels.select("doc_id", "quality").where("doc_id is not null").dropDuplicates(["doc_id"])
    rules = learn_rules(statistics.join(known, "doc_id"))
    return statistics.select("doc_id", *STATISTICS, base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the rules keep it."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    out = judged(read("documents"), read("labels"))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals", "n_lines",
    )


def kept_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the rules keep, unchanged."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    known = labels.select("doc_id", "quality").where("doc_id is not null").dropDuplicates(["doc_id"])
    rules = learn_rules(text_statistics(docs.select("doc_id", "text").join(known, "doc_id")).checkpoint())
    rows = text_statistics(docs.select(F.struct("*").alias("_document"), "text"))
    # The row number keeps the filter above the statistics; pushed below them, it would repeat
    # their expressions for every condition of every rule.
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    return rows.where(verdict(rules) & (F.col("_row") >= 0)).select("_document.*")
