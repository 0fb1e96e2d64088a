"""Posts that the same people like: candidates for the next feed ranking to be tested."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.operators.sizing import broadcast_if_small, spread_for_expansion

PER_PIECE = 256


def shared_likers(likes: DataFrame, min_shared: int = 3, per_piece: int = PER_PIECE) -> DataFrame:
    """(post_id, other_id, shared_likers) for posts ``post_id < other_id`` that at least ``min_shared`` users like.

    ``likes`` has one row per (user_id, post_id).  A user with n posts adds to n²/2 pairs, so each user's posts
    are cut into pieces of ``per_piece``, and any two pieces are paired in a task of their own: very active users are spread over
    the cluster, and pairs are counted where they are made.
    """
    posts = F.sort_array(F.collect_list("post_id"))
    users = likes.groupBy("user_id").agg(posts.alias("posts")).filter(F.size("posts") > 1)
    last = F.floor((F.size("posts") - 1) / per_piece).cast("int")
    starts = users.select("posts", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    starts = starts.select("posts", "i", F.explode(F.sequence("i", "last")).alias("j"))

    def piece(n: str):
        return F.slice("posts", F.col(n) * per_piece + 1, F.lit(per_piece))

    pieces = starts.select(piece("i").alias("left"), piece("j").alias("right")).checkpoint(eager=True)
    mean = pieces.agg(F.avg(F.size("left") * F.size("right")).alias("pairs")).first()["pairs"] or 1
    spread = spread_for_expansion(pieces, int(mean) + 1)
    pairs = spread.select(F.explode("left").alias("post_id"), "right").select("post_id", F.explode("right").alias("other_id"))
    counted = pairs.filter("post_id < other_id").groupBy("post_id", "other_id").agg(F.count("*").alias("shared_likers"))
    return counted.filter(F.col("shared_likers") >= min_shared)


def related_posts(feed: DataFrame, best: int = 10, min_shared: int = 3) -> DataFrame:
    """The ``best`` posts most liked by the same people, for each post.

    ``similarity`` is the number of users who like both posts, divided by those who like at least one.  Ties go to more shared
    likers, then to the smaller id.  Posts with fewer than ``min_shared`` likers can't be related to any and are left out
    before posts are paired.
    """
    likes = feed.filter((F.col("action") == "like") & F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    likes = likes.select("user_id", "post_id").distinct().checkpoint(eager=True)
    sizes = likes.groupBy("post_id").agg(F.count("*").alias("likers")).filter(F.col("likers") >= min_shared)
    sizes = broadcast_if_small(sizes.checkpoint(eager=True))
    pairs = shared_likers(likes.join(sizes, "post_id", "left_semi"), min_shared)
    both = pairs.join(sizes, "post_id").join(sizes.toDF("other_id", "other_likers"), "other_id")
    similarity = F.col("shared_likers") / (F.col("likers") + F.col("other_likers") - F.col("shared_likers"))
    ways = F.array(*[F.struct(F.col(a).alias("post_id"), F.col(b).alias("related_post_id")) for a, b in (("post_id", "other_id"), ("other_id", "post_id"))])
    scored = both.select(F.inline(ways), "shared_likers", similarity.alias("similarity"))
    order = Window.partitionBy("post_id").orderBy(F.desc("similarity"), F.desc("shared_likers"), "related_post_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.select("post_id", "rank", "related_post_id", "shared_likers", "similarity")
