"""VODs that a chatter has not talked in yet, from where the chatters around them talk.

Chatters who reply to each other form circles, found by label propagation. A chatter is offered
the VODs where their circle talks most, then those where everyone does. Both lists are ranked
once; a chatter who knows k VODs looks at the first k + n places only, so the work grows with
the replies and no pair of chatters is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.graph import label_propagation
from chatlens.session import run_dir


def recommend_vods(replies: DataFrame, n: int = 10) -> DataFrame:
    """``user_id, rank, vod_id, score`` for every chatter who wrote one of ``replies``: up to
    ``n`` VODs they don't know, best first. Scores from the circle lie above 1, others below."""
    spark, folder = replies.sparkSession, run_dir(replies.sparkSession, "recommend_vods")
    r = replies.where("user_id is not null and vod_id is not null")
    r.groupBy("user_id", "vod_id").agg(F.count("*").alias("n")).write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    ties = r.where("to_user_id <> user_id").groupBy(F.col("user_id").alias("a"), F.col("to_user_id").alias("b")).agg(F.count("*").alias("w"))
    circles = label_propagation(ties).select(F.col("node").alias("user_id"), F.col("label").alias("circle"))
    member = known.join(circles.hint("merge"), "user_id", "left").withColumn("circle", F.coalesce("circle", "user_id"))

    talk = member.groupBy("circle", "vod_id").agg(F.count("*").alias("chatters"), F.sum("n").alias("replies"))
    order = [F.col("chatters").desc(), F.col("replies").desc(), F.col("vod_id")]
    near = talk.withColumn("place", F.row_number().over(Window.partitionBy("circle").orderBy(*order)))
    people = member.groupBy("user_id", "circle").agg((F.count("*") + n).alias("places"))
    most = people.agg(F.max("places")).first()[0] or 0
    everyone = known.groupBy("vod_id").agg(F.count("*").alias("chatters"), F.sum("n").alias("replies")).orderBy(*order).limit(most)
    far = everyone.withColumn("place", F.row_number().over(Window.orderBy(*order)))

    seen = people.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("places").cast("int"))))
    of_circle = seen.join(near.hint("merge"), ["circle", "place"]).select("user_id", "vod_id", (1 + F.col("chatters") + F.col("replies") / (1 + F.col("replies"))).alias("score"))
    of_all = seen.join(far, "place").select("user_id", "vod_id", (1 / (1.0 + F.col("place"))).alias("score"))
    offers = of_circle.unionByName(of_all).join(known.hint("merge"), ["user_id", "vod_id"], "left_anti").groupBy("user_id", "vod_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "vod_id")
    return offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("user_id", "rank", "vod_id", "score")
