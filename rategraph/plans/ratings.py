"""Ratings jobs over the stored ``rating_lines`` table (one raw line per row).

Each function takes a session and the folder holding the tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.functions.text import fixed_or_nan
from rategraph.operators import ratings as R
from rategraph.operators.predict import prediction_errors, train_ratings
from rategraph.operators.recommend import recommend_titles
from rategraph.operators.similarity import item_cosine, item_pairs
from rategraph.session import fresh_path
from rategraph.sources.ratings import load_ratings, matrix_text, ratings_quarantine
from rategraph.sources.tables import read_table
from rategraph.sources.text import write_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ratings(_lines(spark, data_dir))


def ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed matrix: line_id, file, item, ratings (valid lines only)."""
    return _matrix(spark, data_dir)


def ratings_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: line_id, file, bad_position, bad_field."""
    return ratings_quarantine(_lines(spark, data_dir))


def ratings_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unpivot_ratings(_matrix(spark, data_dir))


def ratings_top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_raters(_matrix(spark, data_dir))


def ratings_top_raters_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_raters_text(R.top_raters(_matrix(spark, data_dir)))


def ratings_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the ratings that a model has not learned from: item, user_id, rating, prediction.

    A tenth of the ratings of each title's last line is held back: those whose line and user leave the same
    remainder modulo ten. The model, the predictions and its error beside that of the titles' means are saved as
    ``model``, ``predictions`` and ``errors`` in a new folder ``rating_model-...`` of the shared folder.
    """
    cells = R.unpivot_ratings(R.dedupe_titles(_matrix(spark, data_dir)))
    held_back = F.pmod("line_id", F.lit(10)) == F.pmod("user_id", F.lit(10))
    model = train_ratings(cells.filter(~held_back))
    path = fresh_path(spark, "rating_model")
    model.save(f"{path}/model")
    write_table(model.predict(cells.filter(held_back)), f"{path}/predictions")
    predicted = spark.read.parquet(f"{path}/predictions")
    write_table(prediction_errors(predicted), f"{path}/errors")
    return predicted.select("item", "user_id", "rating", "prediction")


def ratings_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_count(_lines(spark, data_dir))


def ratings_user_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_average(_matrix(spark, data_dir)).select("user_id", "avg_rating")


def ratings_user_average_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_average_text(R.user_average(_matrix(spark, data_dir)))


def ratings_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_stats(_matrix(spark, data_dir))


def ratings_impute_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.impute_item_mean(_matrix(spark, data_dir))


def ratings_dedupe_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dedupe_titles(_matrix(spark, data_dir)).select("item", "line_id", "ratings")


def ratings_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return item_pairs(load_ratings(lines))


def ratings_item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return item_cosine(load_ratings(lines))


def ratings_item_cosine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    sims = item_cosine(load_ratings(lines))
    text = F.concat_ws(",", F.col("item_a"), F.col("item_b"), fixed_or_nan(F.col("similarity"), 2))
    return sims.select("line_a", "line_b", text.alias("text"))


def ratings_item_cosine_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    last_lines = R.dedupe_titles(load_ratings(lines))
    return item_cosine(last_lines).select("item_a", "item_b", "similarity")


def ratings_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten unrated titles that are most like what each user rated highly: user_id, rank, item, score."""
    return recommend_titles(R.dedupe_titles(_matrix(spark, data_dir)))


def ratings_normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_text(_matrix(spark, data_dir))


# Expected-result SQL (DuckDB dialect, tables as views under their own names). Each statement states
# independently what the job above returns; the tests compare the two.

_VALID_MATRIX = """
fields AS (
  SELECT line_id, file, string_split(line, ',') AS t FROM rating_lines),
typed AS (
  SELECT line_id, file, t[1] AS item, t[2:] AS raw,
         list_transform(t[2:], lambda x: CASE WHEN x = '' THEN NULL ELSE TRY_CAST(trim(x) AS INTEGER) END) AS ratings,
         list_position(list_transform(t[2:], lambda x: x <> '' AND NOT coalesce(
             regexp_full_match(x, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(x) AS INTEGER) IS NOT NULL, false)), true)
           AS bad_position
  FROM fields),
matrix AS (
  SELECT line_id, file, item, CAST(ratings AS INTEGER[]) AS ratings FROM typed WHERE bad_position IS NULL)
"""

VALID_RATING_LINES_SQL = f"WITH {_VALID_MATRIX} SELECT line_id, file, item, ratings FROM matrix"

INVALID_RATING_LINES_SQL = f"""WITH {_VALID_MATRIX}
SELECT line_id, file, CAST(bad_position AS INTEGER) AS bad_position, raw[bad_position] AS bad_field
FROM typed WHERE bad_position IS NOT NULL"""

RATED_CELLS_SQL = f"""WITH {_VALID_MATRIX}
SELECT line_id, item, CAST(i AS INTEGER) AS user_id, ratings[i] AS rating
FROM (SELECT line_id, item, ratings, unnest(generate_series(1, len(ratings))) AS i FROM matrix)
WHERE ratings[i] IS NOT NULL"""

TOP_RATERS_SQL = f"""WITH {_VALID_MATRIX}
SELECT line_id, item,
       CAST(list_filter(generate_series(1, len(ratings)), lambda i: ratings[i] = list_max(ratings)) AS INTEGER[]) AS user_ids
FROM matrix"""

TOP_RATERS_TEXT_SQL = f"""WITH {_VALID_MATRIX}
SELECT line_id, item || ',' || array_to_string(
         list_filter(generate_series(1, len(ratings)), lambda i: ratings[i] = list_max(ratings)), ',') AS text
FROM matrix"""

RATING_FIELD_COUNT_SQL = """
SELECT CAST(coalesce(sum(len(list_filter(string_split(line, ',')[2:], lambda x: x <> ''))), 0) AS BIGINT) AS n_ratings
FROM rating_lines"""

USER_AVERAGE_SQL = f"""WITH {_VALID_MATRIX}
SELECT CAST(i AS INTEGER) AS user_id, avg(ratings[i]) AS avg_rating
FROM (SELECT ratings, unnest(generate_series(1, len(ratings))) AS i FROM matrix)
WHERE ratings[i] IS NOT NULL GROUP BY i"""

USER_AVERAGE_TEXT_SQL = f"""WITH {_VALID_MATRIX},
sums AS (
  SELECT i AS user_id, sum(ratings[i])::HUGEINT AS s, count(*)::HUGEINT AS c
  FROM (SELECT ratings, unnest(generate_series(1, len(ratings))) AS i FROM matrix)
  WHERE ratings[i] IS NOT NULL GROUP BY i),
tenths AS (SELECT user_id, s, (20 * abs(s) + c) // (2 * c) AS q FROM sums)
SELECT CAST(user_id AS INTEGER) AS user_id,
       user_id::VARCHAR || ',' || CASE WHEN s < 0 THEN '-' ELSE '' END || (q // 10)::VARCHAR || '.' || (q % 10)::VARCHAR AS text
FROM tenths"""

LINE_STATS_SQL = f"""WITH {_VALID_MATRIX}
SELECT line_id, item,
       CAST(len(list_filter(ratings, lambda x: x IS NOT NULL)) AS BIGINT) AS n_ratings,
       CAST(coalesce(list_sum(ratings), 0) AS BIGINT) AS rating_sum,
       list_avg(ratings) AS mean_rating,
       list_max(ratings) AS max_rating
FROM matrix"""

MEAN_IMPUTED_VECTORS_SQL = f"""WITH {_VALID_MATRIX}
SELECT line_id, item, list_transform(ratings, lambda x: coalesce(CAST(x AS DOUBLE), m)) AS vec
FROM (SELECT line_id, item, ratings, list_avg(ratings) AS m FROM matrix)"""

LAST_LINE_PER_TITLE_SQL = f"""WITH {_VALID_MATRIX}
SELECT item, max(line_id) AS line_id, arg_max(ratings, line_id) AS ratings FROM matrix GROUP BY item"""

TITLE_PAIRS_SQL = f"""WITH {_VALID_MATRIX}, titles AS (SELECT DISTINCT item FROM matrix)
SELECT a.item AS item_a, b.item AS item_b FROM titles a JOIN titles b ON a.item < b.item"""

# a line without ratings becomes a zero vector here, so its norm is 0 and its similarity NULL
_VECTORS = """
vectors AS (
  SELECT line_id, item, list_transform(ratings, lambda x: coalesce(CAST(x AS DOUBLE), m, 0.0)) AS vec
  FROM (SELECT line_id, item, ratings, list_avg(ratings) AS m FROM {source})),
normed AS (SELECT line_id, item, vec, sqrt(list_dot_product(vec, vec)) AS norm FROM vectors),
pairs AS (
  SELECT a.line_id AS line_a, b.line_id AS line_b, a.item AS item_a, b.item AS item_b,
         CASE WHEN a.norm > 0 AND b.norm > 0 THEN list_dot_product(a.vec, b.vec) / (a.norm * b.norm) END AS similarity
  FROM normed a JOIN normed b ON a.item < b.item)
"""

LINE_COSINE_SQL = f"""WITH {_VALID_MATRIX}, {_VECTORS.format(source='matrix')}
SELECT line_a, line_b, item_a, item_b, similarity FROM pairs"""

LINE_COSINE_TEXT_SQL = f"""WITH {_VALID_MATRIX}, {_VECTORS.format(source='matrix')}
SELECT line_a, line_b, item_a || ',' || item_b || ',' || coalesce(
         CAST(CAST(round(CAST(CAST(similarity AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(38, 2)) AS VARCHAR), 'NaN') AS text
FROM pairs"""

TITLE_COSINE_SQL = f"""WITH {_VALID_MATRIX},
last_lines AS (SELECT max(line_id) AS line_id, item, arg_max(ratings, line_id) AS ratings FROM matrix GROUP BY item),
{_VECTORS.format(source='last_lines')}
SELECT item_a, item_b, similarity FROM pairs"""

NORMALIZED_TEXT_SQL = f"""WITH {_VALID_MATRIX}
SELECT line_id, item || array_to_string(list_transform(ratings, lambda x: ',' || coalesce(CAST(x AS VARCHAR), '')), '') AS text
FROM matrix"""

RECOMMENDED_TITLES_SQL = f"""WITH {_VALID_MATRIX},
last_lines AS (SELECT max(line_id) AS line_id, item, arg_max(ratings, line_id) AS ratings FROM matrix GROUP BY item),
{_VECTORS.format(source='last_lines')},
cells AS (SELECT item, CAST(i AS INTEGER) AS user_id, ratings[i] AS rating
          FROM (SELECT item, ratings, unnest(generate_series(1, len(ratings))) AS i FROM last_lines)),
likeness AS (SELECT item_a AS item, item_b AS other, similarity AS s FROM pairs WHERE similarity IS NOT NULL
            UNION ALL SELECT item_b, item_a, similarity FROM pairs WHERE similarity IS NOT NULL),
scored AS (
  SELECT t.user_id, t.item, sum(s * r.rating) / sum(abs(s)) AS score
  FROM cells r JOIN likeness l ON l.other = r.item JOIN cells t ON t.item = l.item AND t.user_id = r.user_id
  WHERE r.rating IS NOT NULL AND t.rating IS NULL GROUP BY t.user_id, t.item HAVING sum(abs(s)) >= 1e-9),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item) AS rank FROM scored)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item, score FROM ranked WHERE rank <= 10"""
