"""Page decoders and channel components against plain Python on the test tables."""

import json

import pytest

from chatlens import schemas
from chatlens.plans import ingest, patterns
from chatlens.sources.tables import Tables


def python_decode(pages, endpoint, fields, required):
    best = {}
    for p in pages:
        if p["endpoint"] != endpoint or p["status"] != 200:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("data"), list):
            continue
        for rec in body["data"]:
            if not isinstance(rec, dict) or rec.get("id") is None:
                continue
            if required and any(rec.get(f) is None for f in fields):
                continue
            key = (p["fetched_at"], p["page_id"])
            if rec["id"] not in best or key > best[rec["id"]][0]:
                best[rec["id"]] = (key, rec)
    return {k: v[1] for k, v in best.items()}


def same_value(field, got, want):
    if want is None:
        return got is None
    if field == "view_count":
        return float(got) == float(want)
    if isinstance(want, (list, dict)):
        return json.loads(got) == want
    return got == str(want) if not isinstance(want, str) else got == want


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_user_and_video_pages(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    pages = [r.asDict() for r in Tables(spark, folder).api_pages.collect()]  # small test table
    for job, endpoint, fields, required in (
        (ingest.ingest_user_pages, "api/users", schemas.USER_FIELDS, True),
        (ingest.ingest_video_pages, "api/videos", schemas.VIDEO_FIELDS, False),
    ):
        want = python_decode(pages, endpoint, fields, required)
        got = {r["id"]: r for r in job(spark, folder).collect()}
        assert set(got) == set(want)
        for vid, rec in want.items():
            for f in fields:
                assert same_value(f, got[vid][f], rec.get(f)), (endpoint, vid, f, got[vid][f], rec.get(f))


def test_audience_components_match_union_find(spark, sf01):
    t = Tables(spark, sf01)
    overlap = patterns.audience_overlap(spark, sf01).collect()
    vods = t.videos
    with_chat = t.chat_comments.select("content_id").distinct()
    nodes = {r.user_id for r in vods.join(with_chat, vods.id == with_chat.content_id).select("user_id").distinct().collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in overlap:
        a, b = find(r.streamer_a), find(r.streamer_b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.streamer_id: (r.component, r.size) for r in patterns.audience_components(spark, sf01).collect()}
    assert got == want
