"""Rating predictions on made-up users with and without tastes."""

from __future__ import annotations

from pyspark.sql import functions as F

from rategraph.operators.predict import RatingModel, prediction_errors, train_ratings


def split(spark, rating):
    cells = spark.range(80).select(F.col("id").alias("line_id"), F.explode(F.sequence(F.lit(1), F.lit(80))).alias("user_id"))
    cells = cells.withColumn("rating", F.expr(rating).cast("int")).checkpoint()
    held_back = F.pmod("line_id", F.lit(10)) == F.pmod("user_id", F.lit(10))
    return cells.filter(~held_back), cells.filter(held_back)


def test_tastes_are_learned_and_saved(spark, scratch):
    known, asked = split(spark, "if(pmod(hash(user_id), 2) = pmod(hash(line_id, 1), 2), 5, 1)")
    train_ratings(known).save(f"{scratch}/model")
    errors = prediction_errors(RatingModel.load(spark, f"{scratch}/model").predict(asked)).first()
    assert errors["n_ratings"] == 640 and errors["model_error"] < errors["mean_error"] / 4


def test_noise_is_not_learned(spark):
    known, asked = split(spark, "1 + pmod(hash(user_id, line_id), 5)")
    errors = prediction_errors(train_ratings(known).predict(asked)).first()
    assert errors["model_error"] < 1.03 * errors["mean_error"]


def test_unknown_titles_and_users_get_a_mean(spark):
    known = spark.createDataFrame([(1, 1, 5), (1, 2, 4), (2, 1, 1)], "line_id long, user_id int, rating int")
    asked = spark.createDataFrame([(1, 99), (77, 1), (77, 99)], "line_id long, user_id int")
    found = [row["prediction"] for row in train_ratings(known).predict(asked).orderBy("line_id", "user_id").collect()]
    assert found[0] == 4.5 and abs(found[2] - 10 / 3) < 1e-9 and abs(found[1]) < 10
    assert train_ratings(known.limit(0)).predict(asked).agg(F.max("prediction")).first()[0] == 0


def test_titles_may_have_large_ids(spark, scratch):
    known, asked = (
        cells.withColumn("line_id", F.col("line_id") * 10**12 - 5) for cells in split(spark, "if(pmod(hash(user_id), 2) = pmod(hash(line_id, 1), 2), 5, 1)")
    )
    train_ratings(known).save(f"{scratch}/model")
    errors = prediction_errors(RatingModel.load(spark, f"{scratch}/model").predict(asked)).first()
    assert errors["n_ratings"] == 640 and errors["model_error"] < errors["mean_error"] / 4
