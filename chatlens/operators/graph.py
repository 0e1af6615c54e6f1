"""Channel graphs from shared chatters and chatter moves: overlap, components, rank.

Pair counting makes no row for a chatter's pair of channels, since there are far more of those
than comments. Channels lie in blocks; for every two blocks one task counts the chatters that
their channels share in a table of fixed size. Only pairs that share enough leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.time import instant
from chatlens.operators.activity import comments_once, with_channel
from chatlens.operators.communities import communities
from chatlens.session import run_dir, written

#: Channels in one block, about, and the fewest blocks.
WIDTH, BLOCKS = 2000, 12
#: A chatter with more pairs of channels than this in two blocks is counted alone.
MANY = 256


def channel_audiences(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Distinct ``streamer_id, user_id`` pairs of known VODs."""
    c = comments.select("content_id", F.col("commenter._id").alias("user_id")).where(F.col("user_id").isNotNull())
    return with_channel(c.distinct(), videos).select("streamer_id", "user_id").distinct()


def _shared_chatters(width: int, min_shared: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the chatters that channels share, for rows ``low, high, left, right`` sorted by the two
    blocks: each row holds one chatter's channels in both. A pair of blocks needs one table of
    ``width`` times ``width`` counts, however many chatters it has."""

    def found(blocks: tuple[int, int], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row in range(0, width, 256):
            a, b = np.nonzero(counts[row : row + 256] >= min_shared)
            a += row
            if blocks[0] == blocks[1]:
                a, b = a[a < b], b[a < b]
            shared = counts[a, b].astype(np.int64)
            a, b = (side + np.int64(block) * width for side, block in zip((a, b), blocks))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(shared)], names=["a", "b", "shared"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, counts = None, np.zeros((width, width), np.uint32)
        for batch in batches:
            low, high = (batch.column(k).to_numpy() for k in (0, 1))
            (left, begin), (right, start) = ((c.flatten().to_numpy(), c.offsets.to_numpy() - c.offsets[0].as_py()) for c in batch.columns[2:])
            cuts = np.flatnonzero((low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
            for first, end in zip([0, *cuts], [*cuts, len(low)]):
                if end == first:
                    continue
                if blocks != (own := (int(low[first]), int(high[first]))):
                    if blocks:
                        yield from found(blocks, counts)
                        counts[:] = 0
                    blocks = own
                n, m = np.diff(begin[first : end + 1]), np.diff(start[first : end + 1])
                many = n * m > MANY
                for k in np.flatnonzero(many) + first:
                    counts[np.ix_(left[begin[k] : begin[k + 1]], right[start[k] : start[k + 1]])] += 1
                # Chatters of few channels are counted together: every left one with every right one.
                n, m, begins, starts = (x[~many] for x in (n, m, begin[first:end], start[first:end]))
                size = n * m
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                m = np.repeat(m, size)
                np.add.at(counts.reshape(-1), left[np.repeat(begins, size) + at // m].astype(np.int64) * width + right[np.repeat(starts, size) + at % m], 1)
        if blocks:
            yield from found(blocks, counts)

    return run


def audience_overlap(comments: DataFrame, videos: DataFrame, min_shared: int = 5, width: int = WIDTH) -> DataFrame:
    """Channel pairs ``a < b`` sharing at least ``min_shared`` chatters, with Jaccard. Channels lie
    in blocks of about ``width`` at most."""
    least = max(min_shared, 1)
    aud = written(channel_audiences(comments, videos).where("streamer_id is not null"), "audiences")
    sizes = aud.groupBy("streamer_id").agg(F.count("*").alias("audience")).where(F.col("audience") >= least)
    blocks = max(BLOCKS, sizes.count() // width + 1)
    block = F.pmod(F.xxhash64("streamer_id"), F.lit(blocks)).cast("int")
    place = F.row_number().over(Window.partitionBy("block").orderBy("streamer_id")) - 1
    channels = written(sizes.withColumn("block", block).withColumn("place", place), "channels")
    side = (channels.agg(F.max("place")).first()[0] or 0) + 1

    lists = aud.join(channels, "streamer_id").groupBy("user_id", "block").agg(F.collect_list("place").alias("places"))
    lists = written(lists, "lists")
    left = lists.select("user_id", F.col("block").alias("low"), F.col("places").alias("left"))
    right = lists.select("user_id", F.col("block").alias("high"), F.col("places").alias("right"))
    both = left.join(right, "user_id").where("low < high or (low = high and size(left) > 1)").drop("user_id")
    dealt = both.select("low", "high", "left", "right").repartition("low", "high").sortWithinPartitions("low", "high")
    shared = dealt.mapInArrow(_shared_chatters(side, least), "a long, b long, shared long")

    number = F.col("block") * F.lit(side).cast("long") + F.col("place")
    named = lambda key: channels.select(number.alias(key), F.struct("streamer_id", "audience").alias(f"channel_{key}"))
    pairs = shared.join(named("a"), "a").join(named("b"), "b")
    pairs = pairs.select("shared", F.least("channel_a", "channel_b").alias("a"), F.greatest("channel_a", "channel_b").alias("b"))
    return pairs.select(
        F.col("a.streamer_id").alias("streamer_a"), F.col("b.streamer_id").alias("streamer_b"), "shared",
        F.col("a.audience").alias("audience_a"), F.col("b.audience").alias("audience_b"),
        (F.col("shared") / (F.col("a.audience") + F.col("b.audience") - F.col("shared"))).alias("jaccard"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node id of its component) over undirected ``edges (a, b)``.

    Each round gives every node the smallest label of its neighbours and then that label's own
    label, so long chains shrink quickly. Rounds go on until no label changes; labels are
    written as a table, so a plan stays one round deep."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = written(both, "edges")
    labels = written(nodes.select(F.col("node"), F.col("node").alias("label")).distinct(), "labels")
    while True:
        offers = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        near = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        new = written(near.join(further, "label", "left").select("node", F.least("label", "_next").alias("label")), "labels")
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old"))
        labels = new
        if changed.isEmpty():
            break
    return labels.withColumnRenamed("label", "component")


def audience_components(comments: DataFrame, videos: DataFrame, min_shared: int = 5) -> DataFrame:
    nodes = with_channel(comments.select("content_id").distinct(), videos).select(F.col("streamer_id").alias("node"))
    edges = audience_overlap(comments, videos, min_shared).select(F.col("streamer_a").alias("a"), F.col("streamer_b").alias("b"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("streamer_id"), "component", "size")


def _moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within one range partition, sorted by chatter and time: channel moves between
    consecutive comments of a chatter, plus the first and last comment of every chatter
    in the partition, for stitching across partition borders."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    last_user, last_chan = None, None
    firsts: dict = {}
    lasts: dict = {}
    for pdf in batches:
        if pdf.empty:
            continue
        users = pdf["user_id"].tolist()
        chans = pdf["streamer_id"].tolist()
        src, dst = [], []
        for u, ch in zip(users, chans):
            if u == last_user:
                if ch != last_chan:
                    src.append(last_chan)
                    dst.append(ch)
            else:
                firsts[u] = ch
            lasts[u] = ch
            last_user, last_chan = u, ch
        if src:
            yield pd.DataFrame({"kind": "move", "user_id": None, "part": part, "src": src, "dst": dst})
    if firsts:
        rows = [("first", u, part, ch, None) for u, ch in firsts.items()]
        rows += [("last", u, part, ch, None) for u, ch in lasts.items()]
        yield pd.DataFrame(rows, columns=["kind", "user_id", "part", "src", "dst"])


MOVES = "kind string, user_id string, part int, src string, dst string"


def channel_moves(comments: DataFrame, videos: DataFrame, partitions: int | None = None) -> DataFrame:
    """Weighted edges ``src, dst, weight``: consecutive comments of one chatter (by
    instant, ties by comment id) in different channels.

    The comments are range-partitioned by (chatter, instant, id), so even a chatter with a
    third of all comments is spread over many ordered partitions; each partition is
    scanned once in order (streaming, constant memory), and the moves that cross a
    partition border are stitched from two boundary rows per chatter and partition.
    """
    c = comments_once(comments, "content_id", "user_id", "created_at")
    c = c.withColumn("ts", instant(F.col("created_at"))).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    c = with_channel(c, videos).select("user_id", "streamer_id", "ts", "_id")
    n = partitions or c.sparkSession.sparkContext.defaultParallelism
    ordered = c.repartitionByRange(n, "user_id", "ts", "_id").sortWithinPartitions("user_id", "ts", "_id")
    ordered = ordered.select("user_id", "streamer_id")
    found = ordered.mapInPandas(_moves, MOVES)
    inner = found.where(F.col("kind") == "move").select("src", "dst")
    ends = found.where(F.col("kind") != "move")
    w = Window.partitionBy("user_id").orderBy("part", "kind")
    linked = ends.select("*", F.lag("src").over(w).alias("_prev"), F.lag("kind").over(w).alias("_pkind"))
    border = linked.where((F.col("kind") == "first") & (F.col("_pkind") == "last") & (F.col("_prev") != F.col("src")))
    moves = inner.unionByName(border.select(F.col("_prev").alias("src"), F.col("src").alias("dst")))
    return moves.groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))


#: Earlier rounds that each round of :func:`pagerank` combines.
MEMORY = 8


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Random-surfer rank ``node, rank`` over weighted ``edges (src, dst, weight)``:
    r(v) = (1-d)/n + d * (sum_u r(u) w(u,v) / W(u) + D/n), D the rank of nodes without
    out-edges. Iterated until a round changes no rank by ``tol``.

    Rounds start from the mix of the last few rounds whose changes cancel best (Anderson
    acceleration), which takes far fewer rounds than starting from the last one. Only sums over
    all nodes leave the tables. Each round is written as a table: Spark then knows that ranks are
    small and need not shuffle the edges."""
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_W"))
    norm = written(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_W")).alias("p")), "moves")
    ends = norm.select(F.col("src").alias("node")).distinct().withColumn("_out", F.lit(True))
    start = nodes.where("node is not null").join(ends, "node", "left").select("node", F.col("_out").isNull().alias("_dangling"))
    # ``x`` is where a round starts; ``past`` holds the results and changes of the last rounds.
    past = F.array().cast("array<struct<g:double,f:double>>")
    state = written(start.select("*", F.lit(1.0 / n).alias("x"), past.alias("past")), "ranks")
    dangling, k = state.where("_dangling").agg(F.sum("x")).first()[0] or 0.0, 0
    while True:
        sent = norm.join(state.select(F.col("node").alias("src"), "x"), "src")
        came = sent.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("x")).alias("_in"))
        g = (1 - damping) / n + damping * (F.coalesce("_in", F.lit(0.0)) + dangling / n)
        now = state.join(came, "node", "left").withColumn("g", g)
        last = F.array(F.struct("g", (F.col("g") - F.col("x")).alias("f")))
        state = written(now.select("node", "_dangling", F.slice(F.concat(last, "past"), 1, MEMORY).alias("past")), "ranks")
        k = min(k + 1, MEMORY)
        results, changes = ([F.col("past")[i][name] for i in range(k)] for name in "gf")
        change, *sums = state.agg(
            F.max(F.abs(changes[0])), *(F.sum(F.when(F.col("_dangling"), r)) for r in results),
            *(F.sum(changes[i] * changes[j]) for i in range(k) for j in range(i + 1)),
        ).first()
        if change is None or change < tol:
            return state.select("node", results[0].alias("rank"))
        shares = _cancelling(sums[k:], k).tolist()
        dangling = sum(share * (d or 0.0) for share, d in zip(shares, sums))
        state = state.withColumn("x", sum(share * r for share, r in zip(shares, results)))


def _cancelling(products: list[float], k: int) -> np.ndarray:
    """Shares, 1 in all, with which ``k`` changes add up to the smallest one. ``products`` are their
    inner products, the lower triangle by rows."""
    gram = np.zeros((k, k))
    gram[np.tril_indices(k)] = products
    gram += np.tril(gram, -1).T
    size = np.sqrt(np.diag(gram))
    size[size == 0] = 1.0
    # Scaled to like lengths, or the large early changes would drown the late ones.
    found = np.linalg.lstsq(gram / np.outer(size, size) + 1e-14 * np.eye(k), 1 / size, rcond=None)[0] / size
    return found / found.sum()


def channel_rank(comments: DataFrame, videos: DataFrame) -> DataFrame:
    c = comments_once(comments, "content_id", "user_id", "created_at")
    c = c.withColumn("ts", instant(F.col("created_at"))).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    nodes = with_channel(c, videos).select(F.col("streamer_id").alias("node")).distinct()
    ranks = pagerank(nodes, channel_moves(comments, videos))
    return ranks.select(F.col("node").alias("streamer_id"), "rank")


def label_propagation(edges: DataFrame) -> DataFrame:
    """Community labels (``node, label``) over weighted undirected ``edges (a, b, w)`` with
    whole-number weights.

    Every node starts with its own id and wants the label with the largest total weight among
    its neighbours, if that is more than its present label has there (ties: the smaller label).
    In each round about half of the willing nodes move, drawn by a hash of node and round: if all
    moved at once, neighbours could swap labels for ever. It ends when no node wants to move.
    """
    folder = run_dir(edges.sparkSession, "label_propagation")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return edges.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    both = edges.select("a", "b", "w").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    both = written(both.where("a <> b").groupBy("a", "b").agg(F.sum("w").alias("w")), "edges")
    labels = both.select(F.col("a").alias("node")).distinct().select("node", F.col("node").alias("label"))
    turn = 0
    while True:
        # Merge joins, or every round would send all labels to the driver.
        votes = both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node"), "label").agg(
            F.sum("w").alias("score")
        )
        wishes = votes.join(labels.withColumnRenamed("label", "own").hint("merge"), "node").groupBy("node", "own").agg(
            F.max_by("label", F.struct("score", F.col("label") == F.col("own"))).alias("any"),
            F.min_by("label", F.struct((-F.col("score")).alias("s"), F.col("label").alias("l"))).alias("best"),
        )
        # ``any`` is the present label where that is among the heaviest.
        wishes = written(wishes.select("node", "own", F.when(F.col("any") != F.col("own"), F.col("best")).alias("new")), f"round={turn}")
        if wishes.where("new is not null").isEmpty():
            return wishes.select("node", F.col("own").alias("label"))
        moves = F.col("new").isNotNull() & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
        labels = wishes.select("node", F.when(moves, F.col("new")).otherwise(F.col("own")).alias("label"))
        turn += 1


def chatter_communities(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Communities of chatters from who mentions whom and which VODs they share.

    The graph links chatters to mentioned chatters (logins resolved to ids by the latest
    name) and chatters to the VODs they chat in, as a bipartite graph, so shared VODs
    connect chatters without listing chatter pairs. Rows ``user_id, community, size``.
    """
    from chatlens.operators.activity import mention_graph

    c = comments_once(comments, "content_id", "user_id", "user_name", "created_at").where(F.col("user_id").isNotNull())
    names = c.where(F.col("user_name").isNotNull()).groupBy(F.lower("user_name").alias("login")).agg(
        F.max_by("user_id", F.struct("created_at", "user_id")).alias("mentioned_id")
    )
    mentions = mention_graph(comments, videos).join(names, F.col("mentioned_login") == names["login"]).select(
        F.col("user_id").alias("a"), F.col("mentioned_id").alias("b"), F.col("mentions").alias("w")
    ).where(F.col("a") != F.col("b"))
    shared = c.groupBy(F.col("user_id").alias("a"), F.concat(F.lit("vod:"), F.col("content_id")).alias("b")).agg(
        F.count("*").alias("w")
    )
    labels = communities(mentions.unionByName(shared))
    people = labels.where(~F.col("node").startswith("vod:"))
    sizes = people.groupBy("label").agg(F.count("*").alias("size"))
    return people.join(sizes, "label").select(F.col("node").alias("user_id"), F.col("label").alias("community"), "size")


# Reference SQL (DuckDB dialect) for channel pairs sharing chatters; a plain self-join of
# the audiences, fine for checking small tables.
SHARED_AUDIENCE_SQL = """
WITH v AS (SELECT DISTINCT id, user_id AS streamer_id FROM videos),
aud AS (SELECT DISTINCT v.streamer_id, struct_extract(c.commenter, '_id') AS user_id
        FROM chat_comments c JOIN v ON c.content_id = v.id WHERE struct_extract(c.commenter, '_id') IS NOT NULL),
sizes AS (SELECT streamer_id, count(*) AS audience FROM aud GROUP BY 1),
pairs AS (SELECT a.streamer_id AS streamer_a, b.streamer_id AS streamer_b, count(*) AS shared
          FROM aud a JOIN aud b ON a.user_id = b.user_id AND a.streamer_id < b.streamer_id GROUP BY 1, 2)
SELECT streamer_a, streamer_b, shared, sa.audience AS audience_a, sb.audience AS audience_b,
       shared / (sa.audience + sb.audience - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.streamer_id = streamer_a JOIN sizes sb ON sb.streamer_id = streamer_b
WHERE shared >= 5
"""
