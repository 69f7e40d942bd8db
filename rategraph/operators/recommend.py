"""Recommendations from item similarities: the unrated titles most like those a user rated highly.

A user's score for a title is the mean of the user's ratings, weighted by how similar the rated titles are.
The similarity of two lines is the product of their unit vectors, so the sum over all lines can be drawn out of it:
two tables of users by users, added up in one pass over the lines, give a line its weighted sums for all users.

The weights are absolute similarities. They add up in this way only if no line has both positive and negative ratings.
Lines that do are compared one by one with all others, as are all lines if there are too many users for such tables.
Each block of lines then receives the lines that it must be compared with, one part after the other, and only sends on
its best titles for each user.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rategraph.operators.similarity import MIN_BLOCK_ROWS, dense_ratings, filled_and_norms, key_runs, matrix_shape
from rategraph.session import ensure_checkpoint_dir

# the block kernel runs in Python workers; ship its code with the task
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_TITLES = 10
# a smaller sum of similarities says nothing about the title
MIN_WEIGHT = 1e-9
# users up to which their tables are built; both take 64 MB then
TABLE_USERS = 2048
# bytes of a block's ratings as a matrix; a task holds a few such matrices
_BLOCK_BYTES = 16 * 1024 * 1024

_BEST = "user_id int, item string, score double, compared double"


def _unit_vectors(ratings: np.ndarray) -> np.ndarray:
    """The lines with blanks filled and length one; all zero where the similarity is undefined."""
    filled, norms = filled_and_norms(ratings)
    known = np.isfinite(norms) & (norms > 0)
    return np.where(known[:, None], filled, 0.0) / np.where(known, norms, 1.0)[:, None]


def _user_tables(lines: DataFrame, width: int) -> np.ndarray:
    """Over all lines, the sums of unit vector times ratings and of absolute unit vector times rated cells: [2, user, user]."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, width, width))
        for batch in batches:
            if batch.num_rows:
                ratings = dense_ratings(batch.column(0))
                unit, rated = _unit_vectors(ratings), ~np.isnan(ratings)
                tables[0] += unit.T @ np.where(rated, ratings, 0.0)
                tables[1] += np.abs(unit).T @ rated
        if tables.any():
            yield pa.RecordBatch.from_pydict({"user": pa.array(range(width), pa.int32()), "sums": pa.array([tables[:, user].tobytes() for user in range(width)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for user, sums in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals.setdefault(user, np.zeros(2 * width))[:] += np.frombuffer(sums)
        yield pa.RecordBatch.from_pydict({"user": pa.array(totals.keys(), pa.int32()), "sums": pa.array([total.tobytes() for total in totals.values()], pa.binary())})

    schema = "user int, sums binary"
    # one pair of tables per core is enough
    partial = lines.select("ratings").coalesce(lines.sparkSession.sparkContext.defaultParallelism).mapInArrow(count, schema)
    tables = np.zeros((2, width, width))
    for row in partial.repartition("user").mapInArrow(add, schema).collect():
        tables[:, row["user"]] = np.frombuffer(row["sums"]).reshape(2, width)
    return tables


class _Block:
    """Some lines and, for every user, the weighted sums of their similarities so far."""

    def __init__(self, number: int, lines: pa.Table, tables: np.ndarray | None):
        self.number = number
        lines = lines.take(pc.sort_indices(lines.column("item")))  # binary order
        self.items = lines.column("item").combine_chunks()
        ratings = dense_ratings(lines.column("ratings").combine_chunks())
        self.blank, self.unit = np.isnan(ratings), _unit_vectors(ratings)
        self.weighted, self.weight = np.zeros((2, *ratings.shape)) if tables is None else (self.unit @ tables[0], np.abs(self.unit) @ tables[1])

    def add(self, lines: pa.Table) -> None:
        ratings = dense_ratings(lines.column("ratings").combine_chunks())
        similar, rated = self.unit @ _unit_vectors(ratings).T, ~np.isnan(ratings)
        self.weighted += similar @ np.where(rated, ratings, 0.0)
        self.weight += np.abs(similar) @ rated

    def best(self, top: int) -> pa.RecordBatch:
        """Each user's best titles of the block; equal scores by title."""
        known = self.blank & (self.weight >= MIN_WEIGHT)
        score = np.where(known, self.weighted / np.where(known, self.weight, 1.0), np.nan)
        compared = np.round(score, 9) + 0.0  # no negative zero
        first = np.argsort(-compared, axis=0, kind="stable")[:top]  # unknown scores come last
        place, user = np.nonzero(np.take_along_axis(known, first, axis=0))
        row = first[place, user]
        columns = [pa.array((user + 1).astype(np.int32)), self.items.take(pa.array(row)), pa.array(score[row, user]), pa.array(compared[row, user])]
        return pa.RecordBatch.from_arrays(columns, ["user_id", "item", "score", "compared"])


def recommend_titles(matrix: DataFrame, top: int = TOP_TITLES, max_block_rows: int | None = None, table_users: int = TABLE_USERS) -> DataFrame:
    """The best ``top`` unrated titles of every user: ``user_id, rank, item, score``.

    ``matrix`` has one row per title (``line_id, item, ratings``), all of one width. The score is the sum of
    similarity times rating over the sum of absolute similarities, over the titles that the user rated; it is
    compared at nine decimals, equal scores by title. Users and titles without a score are left out.
    """
    spark = matrix.sparkSession
    ensure_checkpoint_dir(spark)
    lines = matrix.select("line_id", "item", "ratings").checkpoint()
    n, width = matrix_shape(lines)
    if n == 0:
        return spark.createDataFrame([], "user_id int, rank int, item string, score double")
    both_signs = F.coalesce((F.array_min("ratings") < 0) & (F.array_max("ratings") > 0), F.lit(False))
    lines = lines.withColumn("single", both_signs if width <= table_users else F.lit(True))
    n_single = lines.filter("single").count()
    shared = spark.sparkContext.broadcast(_user_tables(lines.filter("not single"), width) if n_single < n else None)

    # the blocks of lines that are compared one by one come first, and receive all lines; the others receive only those
    block_rows = max_block_rows or max(1, min(4096, _BLOCK_BYTES // (8 * max(1, width))))
    cores = spark.sparkContext.defaultParallelism
    singles, others = (max(math.ceil(k / block_rows), min(cores, math.ceil(k / MIN_BLOCK_ROWS))) for k in (n_single, n - n_single))
    at = F.xxhash64("line_id")
    own = F.when(F.col("single"), F.pmod(at, F.lit(max(1, singles)))).otherwise(singles + F.pmod(at, F.lit(max(1, others))))
    rows = lines.select(own.cast("int").alias("block"), F.lit(0).alias("part"), "item", "ratings")
    if n_single:
        receivers = F.sequence(F.lit(0), F.when(F.col("single"), singles + others - 1).otherwise(singles - 1))
        part = 1 + F.pmod(F.xxhash64("line_id", F.lit(1)), F.lit(math.ceil(n / block_rows)))
        rows = rows.unionByName(lines.select(F.explode(receivers).alias("block"), part.cast("int").alias("part"), F.lit(None).cast("string").alias("item"), "ratings"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for (number, part), table in key_runs(batches, ["block", "part"]):
            if part == 0:
                if block:
                    yield block.best(top)
                block = _Block(number, table, shared.value if number >= singles else None)
            elif block and block.number == number:
                block.add(table)
        if block:
            yield block.best(top)

    found = rows.repartition("block").sortWithinPartitions("block", "part").mapInArrow(score, _BEST)
    best = Window.partitionBy("user_id").orderBy(F.desc("compared"), "item")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select("user_id", "rank", "item", "score")
