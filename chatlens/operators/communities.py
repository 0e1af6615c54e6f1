"""Communities in a weighted graph, by modularity.

A node belongs where its links weigh more than chance would give it: the weight of its links into
a community, less its own weight times the community's, over the weight of the whole graph. Large
communities must therefore earn every node, which keeps a few busy hubs from pulling the whole
graph into one. Nodes move until that no longer helps; then each community becomes one node of a
smaller graph, and the same goes on there until no two communities gain by joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import written

LEAST_GAIN = 1e-6
#: Rounds without a better division after which a level ends.
PATIENCE = 3


def _settled(links: DataFrame, nodes: DataFrame, total: float) -> DataFrame:
    """The best division (``node, weight, label``) that moves of single nodes found.

    ``links`` holds both directions. About half of the willing nodes move in a round, drawn by a
    hash of node and round: if all moved at once, neighbours could swap places for ever."""
    labels = nodes.withColumn("label", F.col("node"))
    best, highest, since, turn = labels, float("-inf"), 0, 0
    while since < PATIENCE:
        sizes = labels.groupBy("label").agg(F.sum("weight").alias("size"))
        # Merge joins, or every round would send all labels to the driver.
        near = links.join(labels.select(F.col("node").alias("b"), "label").hint("merge"), "b").select(F.col("a").alias("node"), "label", "w")
        own = labels.select("node", "label", F.lit(0.0).alias("w"))
        votes = near.unionByName(own).groupBy("node", "label").agg(F.sum("w").alias("inside")).join(sizes.hint("merge"), "label")
        stays = F.col("label") == F.col("own")
        votes = votes.join(labels.withColumnRenamed("label", "own").hint("merge"), "node").withColumn(
            "gain", F.col("inside") - F.col("weight") * (F.col("size") - F.when(stays, F.col("weight")).otherwise(0.0)) / total
        )
        wishes = written(votes.groupBy("node", "weight", "own").agg(
            F.max_by("label", F.struct("gain", "label")).alias("new"),
            F.max("gain").alias("gain"),
            F.max(F.when(stays, F.col("gain"))).alias("now"),
            F.max(F.when(stays, F.col("inside") / total - F.col("weight") * F.col("size") / total**2)).alias("share"),
        ), "communities")
        willing = F.col("gain") > F.col("now") + LEAST_GAIN
        quality, moving = wishes.agg(F.sum("share"), F.count(F.when(willing, 1))).first()
        since += 1
        if quality is not None and quality > highest + LEAST_GAIN:
            best, highest, since = wishes.select("node", "weight", F.col("own").alias("label")), quality, 0
        if not moving:
            break
        moves = willing & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
        labels = wishes.select("node", "weight", F.when(moves, F.col("new")).otherwise(F.col("own")).alias("label"))
        turn += 1
    return best


def communities(edges: DataFrame) -> DataFrame:
    """Community of each node (``node, label``) of the undirected ``edges (a, b, w)``; a label is
    the name of one of its nodes. Links of a node to itself and links without weight don't count."""
    both = edges.select("a", "b", "w").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    links = written(both.where("a <> b and w > 0").groupBy("a", "b").agg(F.sum("w").cast("double").alias("w")), "communities")
    nodes = written(links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("weight")), "communities")
    names = nodes.select("node", F.col("node").alias("label"))
    number, total = nodes.agg(F.count("*"), F.sum("weight")).first()
    while number > 1:
        found = written(_settled(links, nodes, total), "communities")
        label = found.select(F.col("node").alias("label"), F.col("label").alias("joined"))
        names = written(names.join(label.hint("merge"), "label").select("node", F.col("joined").alias("label")), "communities")
        nodes = written(found.groupBy(F.col("label").alias("node")).agg(F.sum("weight").alias("weight")), "communities")
        before, number = number, nodes.count()
        if number == before:
            break
        for side in ("a", "b"):
            links = links.join(label.withColumnRenamed("label", side).hint("merge"), side).drop(side).withColumnRenamed("joined", side)
        links = written(links.where("a <> b").groupBy("a", "b").agg(F.sum("w").alias("w")), "communities")
    return names
