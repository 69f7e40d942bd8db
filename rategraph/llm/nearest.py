"""Exact top-k search by inner product as a Voronoi kNN join.

With one more component, which gives all candidates the same length, the largest inner products become
the smallest distances. Pivots part the vectors into Voronoi cells, and each cell is summarised by its
radius and its members' smallest distances to the pivot. By the triangle inequality the summaries bound
how far a query's k-th neighbour can be, so a group of queries only receives the candidates that may lie
within its bound. Each group is then solved with matrix products over blocks of candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rategraph.llm.texts import hash_sample
from rategraph.session import ensure_checkpoint_dir

TOP_K = 20
SCALE = 64
MAX_PIVOTS = 1024
# bytes of queries in a group, and of candidates in a block, and the least rows of either worth a task of its own
GROUP_BYTES = 16 * 1024 * 1024
GROUP_QUERIES = 2048
BLOCK_ROWS = 8192
# sums of products below this are exact in double precision
EXACT = 2**53


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down to integers.

    Null vectors and those with null or non-finite components are left out.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & values.isNotNull()).filter(finite)
    return usable.select(F.col("vec_id").cast("long"), F.transform(values, lambda x: F.floor(x * scale)).alias("v"))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, filled up with zeros where one is shorter."""
    if (rows.str.len() == width).all():
        return np.vstack([np.empty((0, width), np.int64), *rows]) if len(rows) else np.empty((0, width), np.int64)
    return np.array([np.pad(np.asarray(row, np.int64), (0, width - len(row))) for row in rows])


def lifted(v: np.ndarray, longest: float, is_query: np.ndarray) -> np.ndarray:
    """The vectors with the component that makes candidates equally long; it is zero for queries."""
    rest = np.sqrt(np.maximum(longest - (v.astype(float) ** 2).sum(axis=1), 0))
    return np.column_stack([v.astype(float), np.where(is_query, 0, rest)])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def query_bounds(pivots: np.ndarray, reach: np.ndarray, nearest: list[np.ndarray], k: int) -> np.ndarray:
    """For each cell of queries, a distance within which each of them has ``k`` candidates.

    ``reach`` is the largest distance of a cell's queries from its pivot, ``nearest`` the smallest
    distances of each cell's candidates from theirs.
    """
    between, bounds = distances(pivots, pivots), np.full(len(pivots), np.inf)
    for i in np.flatnonzero(np.isfinite(reach)):
        within = np.sort(np.concatenate([reach[i] + between[i, j] + near for j, near in enumerate(nearest)]))
        if len(within) >= k:
            bounds[i] = within[k - 1]
    return bounds


def part_rows(n: int, least: int, width: int, tasks: int) -> int:
    """How many of ``n`` rows go together: as many as memory allows, but few enough to keep all tasks busy.

    Each further part is sent another copy of the rows on the other side.
    """
    return max(least, min(math.ceil(n / tasks), GROUP_BYTES // (8 * max(1, width))))


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` comes from ``scaled_vectors``. The candidates of a query are all rows whose id differs;
    equal scores rank by the smaller id. Fewer candidates than ``k`` are all returned. Shorter vectors
    count as filled up with zeros, and fully repeated rows count once. Scores are exact as long as they fit 64-bit integers.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    known = vectors.distinct().withColumn("is_query", is_query).checkpoint()
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, n_queries, width, longest = known.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("v")), F.max(square)).first()
    result = "query_id long, vec_id long, score long"
    if not n_queries:
        return known.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    n_pivots = min(MAX_PIVOTS, math.isqrt(n) // 2 + 1)
    chosen = hash_sample(known, "vec_id", n_pivots).toPandas()
    pivots = lifted(matrix(chosen["v"], width), longest, np.zeros(len(chosen), bool))

    @F.pandas_udf("array<struct<cell: int, distance: double>>")
    def locate(v: pd.Series, query: pd.Series) -> pd.Series:
        found = []
        for role in (False, True):  # every row is a candidate; a query is located in both roles
            away = distances(lifted(matrix(v, width), longest, np.full(len(v), role)), pivots)
            cell = away.argmin(axis=1)
            found.append(zip(cell.tolist(), away[np.arange(len(v)), cell].tolist(), strict=True))
        pairs = zip(*found, strict=True)
        return pd.Series([[{"cell": c, "distance": d} for c, d in pair[: 1 + bool(q)]] for pair, q in zip(pairs, query, strict=True)])

    located = known.withColumn("at", locate("v", "is_query")).checkpoint()
    candidates = located.select("vec_id", "v", F.col("at")[0].alias("at")).select("vec_id", "v", "at.*")
    queries = located.filter("is_query").select("vec_id", "v", F.col("at")[1].alias("at")).select("vec_id", "v", "at.*")
    # summaries: at most k + 1 distances per cell (one may be the query's own) and one radius per cell of queries
    first = F.row_number().over(Window.partitionBy("cell", "part").orderBy("distance"))
    near = candidates.select("cell", "distance", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part"))
    near = near.withColumn("n", first).filter(F.col("n") <= k + 1)
    near = near.groupBy("cell").agg(F.slice(F.sort_array(F.collect_list("distance")), 1, k + 1).alias("near")).toPandas()
    far = queries.groupBy("cell").agg(F.max("distance").alias("far"), F.count("*").alias("n")).toPandas()
    nearest = [np.empty(0)] * n_pivots
    for cell, values in zip(near["cell"], near["near"], strict=True):
        nearest[cell] = np.asarray(values)
    reach = np.full(n_pivots, -np.inf)
    reach[far["cell"]] = far["far"]
    bound = query_bounds(pivots, reach, nearest, k + 1)
    between = distances(pivots, pivots)
    # neighbouring cells of queries share a group; a cell with very many queries is dealt over several
    tasks = known.sparkSession.sparkContext.defaultParallelism
    group_queries, block_rows = part_rows(n_queries, GROUP_QUERIES, width, tasks), part_rows(n, BLOCK_ROWS, width, tasks)
    n_groups = math.ceil(n_queries / group_queries)
    per_cell = np.zeros(n_pivots)
    per_cell[far["cell"]] = far["n"]
    along = np.argsort(between[0], kind="stable")
    end = per_cell[along].cumsum()
    first_group, last_group = np.zeros(n_pivots, int), np.zeros(n_pivots, int)
    first_group[along] = np.minimum((end - per_cell[along]) // group_queries, n_groups - 1)
    last_group[along] = np.minimum(np.maximum(end - 1, 0) // group_queries, n_groups - 1)
    used = np.flatnonzero(np.isfinite(reach))
    slack = 1e-6 * (1 + math.sqrt(longest))

    @F.pandas_udf("array<int>")
    def needed_by(cell: pd.Series, distance: pd.Series) -> pd.Series:
        """The groups with a query cell whose bound the candidate may lie within."""
        gap = np.abs(between[cell.to_numpy()][:, used] - distance.to_numpy()[:, None]) - reach[used]
        hits = gap <= bound[used] + slack
        return pd.Series([sorted({g for i in used[row] for g in range(first_group[i], last_group[i] + 1)}) for row in hits])

    firsts, lasts = F.array(*map(F.lit, first_group.tolist())), F.array(*map(F.lit, last_group.tolist()))
    spread = lasts[F.col("cell")] - firsts[F.col("cell")] + 1
    group = firsts[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), spread).cast("int")
    blocks = math.ceil(n / block_rows)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    sent = candidates.select(F.explode(needed_by("cell", "distance")).alias("group"), block.alias("block"), "vec_id", "v", F.lit(False).alias("asks"))
    asked = queries.select(group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "v", F.lit(True).alias("asks"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        own, asking = rows[~rows["asks"]], rows[rows["asks"]]
        data, found = matrix(own["v"], width), []
        exact = width * float(np.abs(data).max(initial=0)) * math.sqrt(max(longest, 1)) < EXACT
        ids = own["vec_id"].to_numpy()
        for start in range(0, len(asking), 256):
            part = asking.iloc[start : start + 256]
            query = matrix(part["v"], width)
            score = (query.astype(float) @ data.T.astype(float)).astype(np.int64) if exact else query @ data.T
            query_ids = part["vec_id"].to_numpy()
            best = np.argsort(-score, axis=1, kind="stable")[:, : k + 1]  # candidates are in order of their ids
            row = np.repeat(np.arange(len(part)), best.shape[1])
            found.append(pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[best.ravel()], "score": score[row, best.ravel()]}))
        found = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return found[found["query_id"] != found["vec_id"]]

    partial = sent.unionByName(asked).groupBy("group", "block").applyInPandas(solve, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
