"""The scorer as a SQL table function.

``register_sentiment(spark, words)`` registers ``sentiment(text)``, a table function that
returns one row ``compound, negative, neutral, positive``, so that SQL can score texts with
``LATERAL sentiment(body)``. Its body is SQL over a view of the word table: Spark turns the
call into joins and one aggregate over the distinct texts, without Python and for a word table
of any size. The rules are those of :mod:`chatlens.operators.sentiment`; a null text has four
null scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.functions.text import PIECE
from chatlens.operators import sentiment as S


def register_sentiment(spark: SparkSession, words: DataFrame, name: str = "sentiment") -> None:
    """Register the table function ``name`` for this session, with the view ``<name>_words``."""
    words.createOrReplaceTempView(f"{name}_words")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
        "RETURNS TABLE(compound DOUBLE, negative DOUBLE, neutral DOUBLE, positive DOUBLE) "
        f"RETURN {scores_of_text(f'{name}_words')}"
    )


def valued_tokens(words: str) -> str:
    """The tokens of the parameter ``text``, each with its valence ``v`` by rules 1 to 5."""
    tokens = f"""
SELECT toks, array_position(transform(toks, t -> lower(t)), 'but') - 1 AS but,
       size(filter(toks, t -> t = upper(t) AND t <> lower(t))) AS capitals, posexplode(toks) AS (pos, tok)
FROM (
  SELECT filter(zip_with(regexp_extract_all(text, R'{PIECE}', 0), regexp_extract_all(text, R'{PIECE}', 1),
                         (piece, inner_part) -> if(length(inner_part) >= 2, inner_part, piece)), t -> length(t) >= 2) AS toks
)"""
    valued = f"""
SELECT t.*, if(capitals > 0 AND capitals < size(toks) AND tok = upper(tok) AND tok <> lower(tok),
               coalesce(w0.valence + sign(w0.valence) * {S.CAPS_BOOST}D, 0D), coalesce(w0.valence, 0D)) AS v0,
       w1.boost AS b1, w1.negates AS n1, w2.boost AS b2, w2.negates AS n2, w3.boost AS b3, w3.negates AS n3
FROM (SELECT *, lower(tok) AS t0, lower(get(toks, pos - 1)) AS t1, lower(get(toks, pos - 2)) AS t2,
             lower(get(toks, pos - 3)) AS t3 FROM ({tokens})) AS t
LEFT JOIN {words} AS w0 ON w0.word = t0 LEFT JOIN {words} AS w1 ON w1.word = t1
LEFT JOIN {words} AS w2 ON w2.word = t2 LEFT JOIN {words} AS w3 ON w3.word = t3"""
    for back, decay in enumerate(S.BOOSTER_DECAY, 1):
        v = f"v{back - 1}"
        valued = f"""
SELECT *, CASE WHEN b{back} IS NOT NULL THEN {v} + sign({v}) * b{back} * {decay}D
               WHEN n{back} THEN {v} * {S.NEGATION}D ELSE {v} END AS v{back} FROM ({valued})"""
    return f"""
SELECT CASE WHEN but >= 0 AND pos < but THEN v3 * {S.BUT_BEFORE}D
            WHEN but >= 0 AND pos > but THEN v3 * {S.BUT_AFTER}D ELSE v3 END AS v FROM ({valued})"""


def scores_of_text(words: str) -> str:
    """The query that scores the parameter ``text`` with the view ``words`` (rules 6 to 8)."""
    sums = f"""
SELECT coalesce(sum(v), 0D) AS s, coalesce(sum(v + 1) FILTER (WHERE v > 0), 0D) AS up,
       coalesce(sum(1 - v) FILTER (WHERE v < 0), 0D) AS down, count(v) FILTER (WHERE v = 0) AS zeros
FROM ({valued_tokens(words)})"""
    marks = f"""
SELECT *, least(length(text) - length(replace(text, '!', '')), {S.MAX_EXCLAMATIONS}) AS bangs,
       length(text) - length(replace(text, '?', '')) AS asks FROM ({sums})"""
    stressed = f"""
SELECT *, bangs * {S.EXCLAMATION}D
          + CASE WHEN asks > 3 THEN {S.QUESTION_LARGE}D WHEN asks > 1 THEN asks * {S.QUESTION_SMALL}D ELSE 0D END AS p
FROM ({marks})"""
    totals = f"""
SELECT s + sign(round(s, {S.EXACT_DIGITS})) * p AS s, zeros,
       if(round(up, {S.EXACT_DIGITS}) > round(down, {S.EXACT_DIGITS}), up + p, up) AS up,
       if(round(down, {S.EXACT_DIGITS}) > round(up, {S.EXACT_DIGITS}), down + p, down) AS down
FROM ({stressed})"""
    shares = ", ".join(
        f"if(text IS NULL, NULL, coalesce(try_divide({part}, up + down + zeros), 0D))" for part in ("down", "zeros", "up")
    )
    return f"SELECT if(text IS NULL, NULL, s / sqrt(s * s + {S.ALPHA}D)), {shares} FROM ({totals})"


SCORE_DISTINCT_BODIES = """
SELECT t.body, s.compound, s.negative, s.neutral, s.positive
FROM (SELECT DISTINCT message.body AS body FROM chat_comments WHERE message.body IS NOT NULL) AS t,
     LATERAL sentiment(t.body) AS s
"""
