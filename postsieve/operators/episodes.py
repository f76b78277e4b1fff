"""Spells of posting: runs of days with posts and no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_PAUSE = 7


def episodes(posts: DataFrame, longest_pause: int = LONGEST_PAUSE) -> DataFrame:
    """One row per episode of each author in ``posts (user_id, day)``, both never null.

    Posts belong together as long as each comes at most ``longest_pause`` days after the one before.
    They are counted per author and day first, so an author has at most one row a day in one task.
    """
    days = posts.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    in_time = Window.partitionBy("user_id").orderBy("day")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(in_time)) > longest_pause, F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(in_time))
    found = numbered.groupBy("user_id", "episode").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("n").alias("n_posts"),
        F.count(F.lit(1)).alias("n_days"),
    )
    pause = F.date_diff("first_day", F.lag("last_day").over(Window.partitionBy("user_id").orderBy("episode")))
    return found.withColumn("pause_days", pause).drop("episode")
