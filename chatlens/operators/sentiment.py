"""VADER-style lexicon sentiment, computed as a Spark job over a text table.

The scorer follows the heuristics of Hutto and Gilbert (ICWSM 2014) in a reduced form:

1. tokens as in :func:`chatlens.functions.text.tokens`;
2. a token's valence is the lexicon value of its lower-cased form, 0 when absent or when
   the token is a booster; rules 3 to 5 touch only non-zero valences;
3. when some but not all tokens are in capitals, a capitalised token gains
   ``sign(v) * 0.733``;
4. for the tokens one, two and three places back, in that order, a booster adds
   ``sign(v) * b * (1, 0.95, 0.9)`` (b = +0.293 up, -0.293 down) and a negator multiplies
   by -0.74;
5. valences before the first ``but`` are halved and those after it multiplied by 1.5;
6. emphasis ``p`` is 0.292 per '!' (at most four), plus 0.18 per '?' for two or three of
   them or 0.96 for more;
7. ``S = sum(v) + sign(S) * p`` and ``compound = S / sqrt(S^2 + 15)``;
8. ``P = sum(v + 1)`` over positive and ``N = sum(1 - v)`` over negative valences, ``Z``
   counts neutral tokens; ``p`` goes to the strictly larger of P and N; the three
   proportions are P, N, Z over their total (all 0 when no token remains).

Shape of the job: tokens are exploded with their positions, the word table (lexicon plus
modifiers) is joined for each token and for its three predecessors, and the valences are
summed back per row key. The word table is small and fixed, so Catalyst plans these as
broadcast hash joins from its size statistics (``spark.sql.autoBroadcastJoinThreshold``)
and falls back to a shuffle join if a user supplies a lexicon too large for that. The
regrouping is keyed by the caller's row key; when the input is already hash-partitioned
by that key (it is after de-duplication), the whole scorer adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions import text as T

# Constants of the scoring rules.
BOOSTER_UP = 0.293
BOOSTER_DOWN = -0.293
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION = -0.74
CAPS_BOOST = 0.733
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_SMALL = 0.18
QUESTION_LARGE = 0.96
ALPHA = 15.0
# Sums are compared and signed after rounding to this many decimals, so valences that
# cancel exactly (0.6 + 1.9 - 2.5) count as zero whatever order they were added in.
EXACT_DIGITS = 10

SCORES = ["compound", "negative", "neutral", "positive"]


def word_table(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row per word: ``word, valence, boost, negates``.

    Boosters have valence 0 whatever the lexicon says; words that are only modifiers have
    valence 0 and words that are only in the lexicon have no boost and do not negate.
    """
    lex = lexicon.select(
        F.lower("token").alias("word"),
        F.col("valence").cast("double").alias("valence"),
        F.lit(None).cast("double").alias("boost"),
        F.lit(False).alias("negates"),
    )
    mods = modifiers.select(
        F.lower("token").alias("word"),
        F.lit(None).cast("double").alias("valence"),
        F.when(F.col("kind") == "booster_up", F.lit(BOOSTER_UP))
        .when(F.col("kind") == "booster_down", F.lit(BOOSTER_DOWN))
        .alias("boost"),
        (F.col("kind") == "negator").alias("negates"),
    )
    words = lex.unionByName(mods).groupBy("word").agg(
        F.max("valence").alias("valence"), F.max("boost").alias("boost"), F.max("negates").alias("negates")
    )
    return words.select(
        "word",
        F.when(F.col("boost").isNotNull(), F.lit(0.0))
        .otherwise(F.coalesce("valence", F.lit(0.0)))
        .alias("valence"),
        "boost",
        "negates",
    )


def emphasis(text: Column) -> Column:
    """Rule 6: the punctuation emphasis of a whole text."""
    bangs = F.least(T.char_count(text, "!"), F.lit(MAX_EXCLAMATIONS))
    asks = T.char_count(text, "?")
    ask_amp = (
        F.when(asks > 3, F.lit(QUESTION_LARGE))
        .when(asks > 1, asks * QUESTION_SMALL)
        .otherwise(F.lit(0.0))
    )
    return bangs * EXCLAMATION + ask_amp


def score(
    df: DataFrame,
    text: str,
    keys: Sequence[str],
    words: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score the text column ``text`` of ``df``.

    ``keys`` must identify a row of ``df``; the result has one row per key with the
    ``carry`` columns (functionally dependent on the key) and the four scores, which are
    null for a null text and all 0 for a text without tokens.
    """
    keys = list(keys)
    carry = [c for c in carry if c not in keys]
    toks = T.tokens(F.col(text))
    base = df.select(
        *[F.col(c) for c in keys + carry],
        F.col(text).alias("_text"),
        toks.alias("_toks"),
    )
    n_caps = F.size(F.filter("_toks", lambda t: (t == F.upper(t)) & (t != F.lower(t))))
    base = base.select(
        "*",
        emphasis(F.col("_text")).alias("_p"),
        ((n_caps > 0) & (n_caps < F.size("_toks"))).alias("_caps_mode"),
        F.array_position(F.transform("_toks", F.lower), "but").alias("_but"),
    )
    exploded = base.select("*", F.posexplode_outer("_toks").alias("_pos", "_tok"))
    exploded = exploded.select(
        "*",
        F.lower("_tok").alias("_w0"),
        *[F.lower(F.get(F.col("_toks"), F.col("_pos") - d)).alias(f"_w{d}") for d in (1, 2, 3)],
    )

    own = words.select(
        F.col("word").alias("_w0"), F.col("valence").alias("_v0")
    )
    joined = exploded.join(own, "_w0", "left")
    mods = words.where(F.col("boost").isNotNull() | F.col("negates"))
    for d in (1, 2, 3):
        joined = joined.join(
            mods.select(
                F.col("word").alias(f"_w{d}"),
                F.col("boost").alias(f"_b{d}"),
                F.col("negates").alias(f"_n{d}"),
            ),
            f"_w{d}",
            "left",
        )

    # Each rule reads the previous step's column, so every step stays a small expression.
    is_caps = (F.col("_tok") == F.upper("_tok")) & (F.col("_tok") != F.lower("_tok"))
    v = F.coalesce(F.col("_v0"), F.lit(0.0))
    step = joined.select(
        "*", F.when(F.col("_caps_mode") & is_caps & (v != 0), v + F.signum(v) * CAPS_BOOST).otherwise(v).alias("_va")
    )
    prev = "_va"
    for d, decay in zip((1, 2, 3), BOOSTER_DECAY):
        v = F.col(prev)
        nxt = f"_va{d}"
        step = step.select(
            "*",
            F.when(v == 0, v)
            .when(F.col(f"_b{d}").isNotNull(), v + F.signum(v) * F.col(f"_b{d}") * decay)
            .when(F.coalesce(F.col(f"_n{d}"), F.lit(False)), v * NEGATION)
            .otherwise(v)
            .alias(nxt),
        )
        prev = nxt
    v = F.col(prev)
    but_index = F.col("_but") - 1
    v = (
        F.when((F.col("_but") > 0) & (F.col("_pos") < but_index), v * BUT_BEFORE)
        .when((F.col("_but") > 0) & (F.col("_pos") > but_index), v * BUT_AFTER)
        .otherwise(v)
    )
    valued = step.select(*keys, *carry, "_text", "_p", "_tok", v.alias("_v"))

    agg = valued.groupBy(*keys, *carry).agg(
        F.max(F.col("_text").isNotNull()).alias("_has_text"),
        F.max("_p").alias("_p"),
        F.sum("_v").alias("_s"),
        F.sum(F.when(F.col("_v") > 0, F.col("_v") + 1)).alias("_pp"),
        F.sum(F.when(F.col("_v") < 0, 1 - F.col("_v"))).alias("_nn"),
        F.count(F.when((F.col("_v") == 0) & F.col("_tok").isNotNull(), 1)).alias("_zz"),
    )
    s0 = F.coalesce("_s", F.lit(0.0))
    pp0 = F.coalesce("_pp", F.lit(0.0))
    nn0 = F.coalesce("_nn", F.lit(0.0))
    pp_r = F.round(pp0, EXACT_DIGITS)
    nn_r = F.round(nn0, EXACT_DIGITS)
    sums = agg.select(
        *keys,
        *carry,
        "_has_text",
        (s0 + F.signum(F.round(s0, EXACT_DIGITS)) * F.col("_p")).alias("_s"),
        F.when(pp_r > nn_r, pp0 + F.col("_p")).otherwise(pp0).alias("_pp"),
        F.when(nn_r > pp_r, nn0 + F.col("_p")).otherwise(nn0).alias("_nn"),
        F.col("_zz").cast("double").alias("_zz"),
    )
    sums = sums.select("*", (F.col("_pp") + F.col("_nn") + F.col("_zz")).alias("_total"))
    has_text = F.col("_has_text")
    total = F.col("_total")

    def share(x: str) -> Column:
        return F.when(has_text, F.when(total > 0, F.col(x) / total).otherwise(F.lit(0.0)))

    return sums.select(
        *keys,
        *carry,
        F.when(has_text, F.col("_s") / F.sqrt(F.col("_s") * F.col("_s") + ALPHA)).alias("compound"),
        share("_nn").alias("negative"),
        share("_zz").alias("neutral"),
        share("_pp").alias("positive"),
    )


def score_texts(texts: DataFrame, text: str, words: DataFrame) -> DataFrame:
    """One row per distinct non-null value of ``text`` with its four scores."""
    distinct = texts.select(F.col(text).alias("body")).where(F.col("body").isNotNull()).distinct()
    return score(distinct, "body", ["body"], words)


def pivot_scores(long: DataFrame, key: str = "body", name: str = "name", value: str = "value") -> DataFrame:
    """Long-form ``(key, name, value-as-text)`` score rows pivoted into the four numeric
    score columns; values that do not parse are null, identical rows collapse. The pivot
    values are fixed, so Spark runs no job to discover them."""
    return (
        long.groupBy(key)
        .pivot(name, SCORES)
        .agg(F.max(F.col(value).try_cast("double")))
        .select(key, *[F.col(s).cast("double").alias(s) for s in SCORES])
    )


# Reference SQL (DuckDB dialect) of the scoring rules. ``scored_texts_cte(source)`` scores
# the distinct non-null ``body`` values of the relation ``source``; the CTE ``scores``
# holds ``body, compound, negative, neutral, positive``.
def scored_texts_cte(source: str) -> str:
    from chatlens.functions.text import tokens_sql

    return f"""
texts AS (SELECT DISTINCT body FROM {source} WHERE body IS NOT NULL),
words AS (
  SELECT word,
         CASE WHEN max(boost) IS NOT NULL THEN 0.0 ELSE coalesce(max(valence), 0.0) END AS valence,
         max(boost) AS boost, coalesce(bool_or(negates), false) AS negates
  FROM (
    SELECT lower(token) AS word, CAST(valence AS DOUBLE) AS valence, CAST(NULL AS DOUBLE) AS boost, false AS negates
    FROM lexicon
    UNION ALL
    SELECT lower(token), NULL,
           CASE kind WHEN 'booster_up' THEN {BOOSTER_UP} WHEN 'booster_down' THEN {BOOSTER_DOWN} END,
           kind = 'negator'
    FROM modifiers
  ) GROUP BY word
),
meta AS (
  SELECT body, toks, len(toks) AS n,
         len(list_filter(toks, lambda t: t = upper(t) AND t <> lower(t))) AS n_caps,
         coalesce(list_position(list_transform(toks, lambda t: lower(t)), 'but'), 0) AS but_pos,
         least(length(body) - length(replace(body, '!', '')), {MAX_EXCLAMATIONS}) * {EXCLAMATION}
           + CASE WHEN length(body) - length(replace(body, '?', '')) > 3 THEN {QUESTION_LARGE}
                  WHEN length(body) - length(replace(body, '?', '')) > 1
                    THEN (length(body) - length(replace(body, '?', ''))) * {QUESTION_SMALL}
                  ELSE 0.0 END AS p
  FROM (SELECT body, {tokens_sql("body")} AS toks FROM texts)
),
pos AS (SELECT body, toks, n, n_caps, but_pos, unnest(generate_series(1, len(toks))) AS i FROM meta),
j AS (
  SELECT pos.*, toks[i] AS tok, coalesce(a.valence, 0.0) AS val,
         m1.boost AS b1, coalesce(m1.negates, false) AS n1,
         m2.boost AS b2, coalesce(m2.negates, false) AS n2,
         m3.boost AS b3, coalesce(m3.negates, false) AS n3
  FROM pos
  LEFT JOIN words a ON a.word = lower(toks[i])
  LEFT JOIN words m1 ON i > 1 AND m1.word = lower(toks[i - 1])
  LEFT JOIN words m2 ON i > 2 AND m2.word = lower(toks[i - 2])
  LEFT JOIN words m3 ON i > 3 AND m3.word = lower(toks[i - 3])
),
va AS (
  SELECT *, CASE WHEN n_caps > 0 AND n_caps < n AND tok = upper(tok) AND tok <> lower(tok) AND val <> 0
                 THEN val + sign(val) * {CAPS_BOOST} ELSE val END AS v0 FROM j
),
v1 AS (SELECT *, CASE WHEN v0 = 0 THEN v0 WHEN b1 IS NOT NULL THEN v0 + sign(v0) * b1 * {BOOSTER_DECAY[0]}
                      WHEN n1 THEN v0 * {NEGATION} ELSE v0 END AS w1 FROM va),
v2 AS (SELECT *, CASE WHEN w1 = 0 THEN w1 WHEN b2 IS NOT NULL THEN w1 + sign(w1) * b2 * {BOOSTER_DECAY[1]}
                      WHEN n2 THEN w1 * {NEGATION} ELSE w1 END AS w2 FROM v1),
v3 AS (SELECT *, CASE WHEN w2 = 0 THEN w2 WHEN b3 IS NOT NULL THEN w2 + sign(w2) * b3 * {BOOSTER_DECAY[2]}
                      WHEN n3 THEN w2 * {NEGATION} ELSE w2 END AS w3 FROM v2),
vb AS (SELECT body, CASE WHEN but_pos > 0 AND i < but_pos THEN w3 * {BUT_BEFORE}
                         WHEN but_pos > 0 AND i > but_pos THEN w3 * {BUT_AFTER} ELSE w3 END AS v FROM v3),
sums AS (
  SELECT body, sum(v) AS s, coalesce(sum(v + 1) FILTER (WHERE v > 0), 0.0) AS pp,
         coalesce(sum(1 - v) FILTER (WHERE v < 0), 0.0) AS nn, count(*) FILTER (WHERE v = 0) AS zz
  FROM vb GROUP BY body
),
fin AS (
  SELECT m.body, m.p, coalesce(s.s, 0.0) AS s0, coalesce(s.pp, 0.0) AS pp0, coalesce(s.nn, 0.0) AS nn0,
         CAST(coalesce(s.zz, 0) AS DOUBLE) AS zz
  FROM meta m LEFT JOIN sums s USING (body)
),
fin2 AS (
  SELECT body, zz, s0 + sign(round(s0, {EXACT_DIGITS})) * p AS s,
         CASE WHEN round(pp0, {EXACT_DIGITS}) > round(nn0, {EXACT_DIGITS}) THEN pp0 + p ELSE pp0 END AS pp,
         CASE WHEN round(nn0, {EXACT_DIGITS}) > round(pp0, {EXACT_DIGITS}) THEN nn0 + p ELSE nn0 END AS nn
  FROM fin
),
scores AS (
  SELECT body, s / sqrt(s * s + {ALPHA}) AS compound,
         CASE WHEN pp + nn + zz > 0 THEN nn / (pp + nn + zz) ELSE 0.0 END AS negative,
         CASE WHEN pp + nn + zz > 0 THEN zz / (pp + nn + zz) ELSE 0.0 END AS neutral,
         CASE WHEN pp + nn + zz > 0 THEN pp / (pp + nn + zz) ELSE 0.0 END AS positive
  FROM fin2
)"""


CHAT_BODIES_CTE = """
bodies AS (SELECT struct_extract(message, 'body') AS body FROM chat_comments)"""

DISTINCT_TEXT_SCORES_SQL = "WITH" + CHAT_BODIES_CTE + "," + scored_texts_cte("bodies") + "\nSELECT * FROM scores"
