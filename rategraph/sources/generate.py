"""A seeded synthetic ratings matrix of any size, for load and scale trials.

Item i is titled ``t<i>``; the cell of item i and user u takes the first 8 hex digits of
md5("<seed>:<i>:<u>") modulo 6, and 0 means blank, so each rating 1..5 and the blank are about
equally likely. Every value depends only on (seed, item, user), never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_ratings(spark: SparkSession, n_items: int = 1000, n_users: int = 1000, seed: int = 42) -> DataFrame:
    """A matrix ``line_id, item, ratings`` with ``n_items`` rows of ``n_users`` fields."""
    users = F.sequence(F.lit(1), F.lit(n_users)) if n_users > 0 else F.array().cast("array<int>")
    items = spark.range(n_items).withColumnRenamed("id", "i")
    prefix = F.concat(F.lit(f"{seed}:"), F.col("i").cast("string"), F.lit(":"))

    def cell(u):
        digest = F.md5(F.concat(F.col("_prefix"), u.cast("string")))
        return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(6)).cast("int")

    return (
        items.withColumn("_prefix", prefix)
        .select(
            F.col("i").alias("line_id"),
            F.concat(F.lit("t"), F.col("i").cast("string")).alias("item"),
            F.transform(users, lambda u: F.nullif(cell(u), F.lit(0))).alias("ratings"),
        )
    )
