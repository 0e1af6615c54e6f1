"""The streamed sentiment report against the batch report."""

import math

import pytest

from chatlens.operators.sentiment import word_table
from chatlens.session import run_dir
from chatlens.sources.tables import Tables
from chatlens.streaming.chat_stream import comment_stream
from chatlens.streaming.user_totals import UserTotals


def assert_same_report(got, expected):
    got, expected = ({tuple(r)[:5]: tuple(r)[5:] for r in x.collect()} for x in (got, expected))
    assert got.keys() == expected.keys() and got
    assert all(math.isclose(a, b, abs_tol=1e-9) for k in got for a, b in zip(got[k], expected[k]))


def test_report_of_an_empty_stream_is_empty(spark, sf001):
    t = Tables(spark, sf001)
    folder = run_dir(spark, "test-user-totals")
    t.chat_comments.limit(0).write.parquet(f"{folder}/files")
    totals = UserTotals(spark, folder, word_table(t.lexicon, t.modifiers))
    totals.run(comment_stream(spark, f"{folder}/files"), f"{folder}/checkpoint")
    assert totals.report(t.videos).count() == 0
