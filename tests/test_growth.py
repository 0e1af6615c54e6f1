"""Jobs whose memory, shuffles and broadcasts must not outgrow their input. All rows are made up."""

from itertools import combinations

from chatlens import schemas, session
from chatlens.operators import erasure, graph, sentiment
from chatlens.plans import corrections
from chatlens.sources.tables import Tables


def plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_lists_of_vods_keep_one_row_for_each(spark, sf001):
    t = Tables(spark, sf001)
    words = sentiment.word_table(t.lexicon, t.modifiers)
    versions = corrections.report_versions(t.chat_comments, t.comment_arrivals, t.videos, words)
    assert "Generate explode(" not in plan(versions).rsplit("min(due", 1)[0]


def test_pairs_of_a_chatter_in_many_channels_are_made_one_by_one(spark):
    names = [f"c{k:03}" for k in range(60)]
    videos = spark.createDataFrame([(f"v{c}", c) for c in names], "id string, user_id string")
    rows = [dict(_id=f"{c}{u}", content_id=f"v{c}", commenter=dict(_id=str(u))) for c in names for u in range(5)]
    found = graph.audience_overlap(spark.createDataFrame(rows, schemas.COMMENT), videos)
    assert sorted((r.streamer_a, r.streamer_b, r.shared) for r in found.collect()) == [(a, b, 5) for a, b in combinations(names, 2)]
    assert "flatten(" not in plan(found)


def test_shared_chatters_are_counted_without_a_row_for_each_pair(spark):
    videos = spark.createDataFrame([(f"v{k}", f"c{k:02}") for k in range(40)], "id string, user_id string")
    # Made-up chatters: number u talks in every channel whose number it does not divide.
    talks = {f"c{k:02}": {u for u in range(2, 14) if k % u} for k in range(40)}
    rows = [dict(_id=f"{k}-{u}", content_id=f"v{k}", commenter=dict(_id=str(u))) for k in range(40) for u in talks[f"c{k:02}"]]
    found = graph.audience_overlap(spark.createDataFrame(rows, schemas.COMMENT), videos, width=3)
    wanted = {(a, b): len(talks[a] & talks[b]) for a, b in combinations(sorted(talks), 2)}
    assert {(r.streamer_a, r.streamer_b): r.shared for r in found.collect()} == {k: n for k, n in wanted.items() if n >= 5}
    assert "Generate" not in plan(found)


def test_channels_of_one_audience_are_one_component(spark):
    videos = spark.createDataFrame([(f"v{k}", f"c{k}") for k in range(9)], "id string, user_id string")
    rows = [dict(_id=f"{k}-{u}", content_id=f"v{k}", commenter=dict(_id=str(u))) for k in range(9) for u in range(5 if k < 8 else 4)]
    found = graph.audience_components(spark.createDataFrame(rows, schemas.COMMENT), videos).collect()
    assert {r.streamer_id: (r.component, r.size) for r in found} == {**{f"c{k}": ("c0", 8) for k in range(8)}, "c8": ("c8", 1)}


def test_erasure_shuffles_whole_comments_once(spark):
    comments = spark.createDataFrame([dict(_id="a", commenter=dict(_id="1", name="ann"))], schemas.COMMENT)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = erasure.erase_comments(comments, spark.createDataFrame([("7",)], "user_id string"))
        steps = found._jdf.queryExecution().executedPlan().toString().split("Scan", 1)[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert steps.count("Exchange ") == 1


def test_rank_takes_few_rounds(spark, monkeypatch):
    # Channel 0 has no way out; all others lead there. The last rank alone needs over 100 rounds here.
    nodes = spark.createDataFrame([(str(k),) for k in range(20)], "node string")
    edges = spark.createDataFrame([(str(k), "0", 1.0 * k) for k in range(1, 20)], "src string, dst string, weight double")
    rounds = []
    monkeypatch.setattr(graph, "written", lambda frame, name: rounds.append(name) or session.written(frame, name))
    found = {r.node: r["rank"] for r in graph.pagerank(nodes, edges).collect()}
    # r0 = a + 19 * 0.85 * r, r = a, a = 0.15 / 20 + 0.85 * r0 / 20
    rest = 1 / (20 + 19 * 0.85)
    assert abs(found.pop("0") - (1 - 19 * rest)) < 1e-11 and len(found) == 19
    assert all(abs(rank - rest) < 1e-11 for rank in found.values())
    assert rounds.count("ranks") < 12
