"""Predicting how a user would rate a title.

A prediction is the title's mean rating plus what the user's and the title's latent factors add to it. The factors are
fitted to the ratings' deviations by alternating least squares. How much of their sum counts is measured on ratings
that a first fit has not seen, so that factors which only repeat noise count for little.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.operators.skew import lookup_join, salts_for
from rategraph.session import ensure_checkpoint_dir

FACTORS = 8
ROUNDS = 8
PENALTY = 0.1
# one known rating in so many measures the weight of the factors
TRIAL_STEP = 10
# ratings that one block of the factorization holds; ten blocks are the least
BLOCK_RATINGS = 4_000_000


@dataclass
class RatingModel:
    """Titles (``line_id, mean``, and ``title``, their number in the factors), the mean of all ratings, the factors and their weight."""

    means: DataFrame
    overall: float
    factors: ALSModel | None
    weight: float

    def predict(self, cells: DataFrame) -> DataFrame:
        """``cells`` (``line_id, user_id`` and others) with ``title_mean`` and ``prediction``, which are always finite."""
        found = cells.join(self.means, "line_id", "left").withColumn("title_mean", F.coalesce("mean", F.lit(self.overall))).drop("mean")
        if self.factors is None:
            return found.withColumn("prediction", F.col("title_mean")).drop("title")
        found = self.factors.transform(found.withColumn("title", F.coalesce("title", F.lit(-1)))).drop("title")
        added = F.nanvl(F.coalesce(F.col("prediction").cast("double"), F.lit(0.0)), F.lit(0.0))
        return found.withColumn("prediction", F.col("title_mean") + self.weight * added)

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.means.write.parquet(f"{path}/means")
        scalars = self.means.sparkSession.createDataFrame([(self.overall, self.weight)], "overall double, weight double")
        scalars.write.parquet(f"{path}/scalars")
        if self.factors is not None:
            self.factors.save(f"{path}/factors")

    @staticmethod
    def load(spark: SparkSession, path: str) -> RatingModel:
        """The model that ``save`` wrote to ``path``."""
        overall, weight = spark.read.parquet(f"{path}/scalars").first()
        factors = ALSModel.load(f"{path}/factors") if weight else None
        return RatingModel(spark.read.parquet(f"{path}/means"), overall, factors, weight)


def _numbered(means: DataFrame) -> DataFrame:
    """``means`` with ``title``, a number of 32 bits: ``line_id`` itself if all of them fit, else one made from the row's place."""
    rows = means.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    low, high, last = rows.agg(F.min("line_id"), F.max("line_id"), F.max(part)).first()
    fit = low is None or 0 <= low and high < 1 << 31
    return rows.withColumn("title", (F.col("line_id") if fit else place * (last + 1) + part).cast("int")).drop("at")


def _fit(cells: DataFrame) -> tuple[DataFrame, float, ALSModel | None]:
    """Means of the titles, the overall mean and factors of ``cells``; no factors without any ratings."""
    means = _numbered(cells.groupBy("line_id").agg(F.avg("rating").alias("mean")))
    overall = cells.agg(F.avg("rating")).first()[0]
    if overall is None:
        return means, 0.0, None
    n = cells.count()
    known = lookup_join(cells, means, on="line_id", salt_cols=["user_id"], n_salts=salts_for(n), how="inner")
    known = known.select("user_id", "title", (F.col("rating") - F.col("mean")).cast("float").alias("off"))
    als = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=PENALTY, userCol="user_id", itemCol="title", ratingCol="off", seed=7)
    als.setNumBlocks(max(10, math.ceil(n / BLOCK_RATINGS)))
    return means, float(overall), als.fit(known)


def train_ratings(cells: DataFrame) -> RatingModel:
    """A model of the ratings in ``line_id, user_id, rating``; each ``line_id`` is a title."""
    ensure_checkpoint_dir(cells.sparkSession)
    known = cells.select("line_id", "user_id", "rating").checkpoint()
    trial = F.pmod(F.xxhash64("line_id", "user_id"), F.lit(TRIAL_STEP)) == 0
    first = RatingModel(*_fit(known.filter(~trial)), 1.0)
    added = F.col("prediction") - F.col("title_mean")
    both, square = first.predict(known.filter(trial)).agg(F.sum(added * (F.col("rating") - F.col("title_mean"))), F.sum(added * added)).first()
    weight = min(1.0, max(0.0, both / square)) if square else 0.0
    means, overall, factors = _fit(known)
    return RatingModel(means, overall, factors if weight else None, weight)


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """One row: ``n_ratings`` and the root mean square errors of the model and of the titles' means."""
    error = lambda column: F.sqrt(F.avg(F.pow(F.col("rating") - F.col(column), 2)))
    return predicted.agg(F.count("*").alias("n_ratings"), error("prediction").alias("model_error"), error("title_mean").alias("mean_error"))
