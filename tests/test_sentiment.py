import math

import pytest

from chatlens.operators import sentiment

# An invented lexicon and modifier list, small enough to check scores by hand.
LEXICON = [("good", 2.0), ("love", 3.0), (":)", 2.0), ("bad", -2.5), ("hate", -3.0), ("boring", -1.5)]
MODIFIERS = [("very", "booster_up"), ("slightly", "booster_down"), ("not", "negator")]

GOLDEN = [
    ("good stream", 0.458831, 0, 0.250000, 0.750000),
    ("very good stream", 0.509457, 0, 0.377858, 0.622142),
    ("GOOD stream", 0.576561, 0, 0.211282, 0.788718),
    ("good stream!!", 0.554999, 0, 0.218150, 0.781850),
    ("not good", -0.356959, 0.712644, 0.287356, 0),
    ("good game but boring chat", -0.307148, 0.393939, 0.363636, 0.242424),
    ("I hate this lag", -0.612372, 0.666667, 0.333333, 0),
    ("slightly bad audio", -0.495101, 0.615902, 0.384098, 0),
    ("love it :)", 0.790569, 0, 0.125000, 0.875000),
    ("hello chat", 0, 0, 1, 0),
    ("bad call??", -0.594036, 0.794239, 0.205761, 0),
    ("", 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def words(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, kind string")
    return sentiment.word_table(lex, mods)


def test_golden_scores(spark, words):
    texts = spark.createDataFrame([(i, g[0]) for i, g in enumerate(GOLDEN)] + [(99, None)], "id int, body string")
    got = {r["id"]: r for r in sentiment.score(texts, "body", ["id"], words).collect()}
    for i, (body, *expected) in enumerate(GOLDEN):
        row = got[i]
        for name, value in zip(sentiment.SCORES, expected):
            assert math.isclose(row[name], value, abs_tol=1e-6), (body, name, row[name], value)
    assert all(got[99][s] is None for s in sentiment.SCORES)


def test_table_scorer_matches_per_text_rules(spark, sf01):
    """The table scorer against the per-text rules over every distinct chat text."""
    import text_rules as rules
    from chatlens.sources.tables import Tables

    t = Tables(spark, sf01)
    words = sentiment.word_table(t.lexicon, t.modifiers)
    rows = words.collect()
    valence = {r["word"]: r["valence"] for r in rows if r["valence"]}
    boost = {r["word"]: r["boost"] for r in rows if r["boost"] is not None}
    negators = {r["word"] for r in rows if r["negates"]}
    scored = sentiment.score_texts(t.chat_comments.select("message.body"), "body", words).collect()
    assert len(scored) > 1000
    for r in scored:
        expected = rules.score(r["body"], valence, boost, negators)
        got = (r["compound"], r["negative"], r["neutral"], r["positive"])
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, expected)), (r["body"], got, expected)
        assert -1 <= r["compound"] <= 1
        total = r["negative"] + r["neutral"] + r["positive"]
        assert math.isclose(total, 1.0, abs_tol=1e-9) or total == 0


def test_extra_spaces_do_not_change_lower_case_text(spark, words):
    texts = spark.createDataFrame([(0, "good game but boring chat"), (1, "  good \t game  but   boring chat ")], "id int, body string")
    got = {r["id"]: r for r in sentiment.score(texts, "body", ["id"], words).collect()}
    for s in sentiment.SCORES:
        assert math.isclose(got[0][s], got[1][s], abs_tol=1e-12)


def test_pivot_scores_parses_and_collapses(spark):
    long = spark.createDataFrame(
        [("a", "compound", "0.5"), ("a", "compound", "0.5"), ("a", "negative", "0.1"), ("b", "positive", "n/a")],
        "body string, name string, value string",
    )
    got = {r["body"]: r for r in sentiment.pivot_scores(long).collect()}
    assert got["a"]["compound"] == 0.5 and got["a"]["negative"] == 0.1 and got["a"]["neutral"] is None
    assert got["b"]["positive"] is None


def test_sql_function_equals_the_table_scorer(spark, sf01, words):
    """Every distinct chat text and odd ones made up here, scored in SQL without Python."""
    from chatlens.functions.sql import register_sentiment
    from chatlens.sources.tables import Tables

    odd = [(None,), ("",), ("  ",), ("!!!! ????",), ("x",), ("VERY good, but not BAD?!",), ("good " * 3000,)]
    texts = Tables(spark, sf01).chat_comments.select("message.body").unionByName(spark.createDataFrame(odd, "body string")).distinct()
    texts.createOrReplaceTempView("texts_to_score")
    register_sentiment(spark, words)
    scored = spark.sql("SELECT body, s.* FROM texts_to_score, LATERAL sentiment(body) AS s")
    assert "Python" not in scored._jdf.queryExecution().toString()
    got = {r.body: tuple(r)[1:] for r in scored.collect()}
    expected = {r.body: tuple(r)[1:] for r in sentiment.score(texts, "body", ["body"], words).collect()}
    assert got.keys() == expected.keys() and got[None] == (None,) * 4
    assert all(math.isclose(a, b, abs_tol=1e-9) for k in got if k is not None for a, b in zip(got[k], expected[k]))
