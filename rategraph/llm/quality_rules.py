"""Quality rules: fixed limits, and an isolation forest over the statistics that such rules use.

Random splits part an unusual document from the others after few steps, so short paths through the
trees mark anomalies. The trees grow on small samples of documents that reviewers accepted, and the
path length below which a document is rejected is set by what it does to all labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rategraph.llm.texts import hash_sample, map_texts
from rategraph.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
TREES = 200
TREE_ROWS = 256
# share of the accepted labelled documents that the forest may reject
MAX_FALSE_REJECTS = 0.002
SCORE_STEPS = 2000

_UPPER = bytes(range(0x41, 0x5B))
_PLAIN = bytes(c for c in range(256) if c >= 0x80 or chr(c).isalnum() or chr(c) in BLANKS)
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_marks long, n_distinct long, n_lines long"


def text_statistics(text: str) -> tuple[int, ...]:
    """The numbers named in ``STATISTICS``.

    Words are runs of characters other than ASCII white space. A line counts as a duplicate if it has a
    word and equals an earlier line. A word counts as repeated if it stands in a window of three words
    that the text holds twice or more. Marks are ASCII characters other than letters, digits and blanks.
    """
    data = text.encode()
    words = data.split()
    lines = Counter(line for line in text.split("\n") if line.strip(BLANKS))
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts, repeated, covered = Counter(windows), 0, 0
    if len(counts) < len(windows):
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        lines.total() - len(lines),
        repeated,
        len(data) - len(data.translate(None, _UPPER)),
        len(data.translate(None, _PLAIN)),
        len(set(words)),
        lines.total(),
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns of ``STATISTICS``, one row per row; a null text has no words."""
    names = [column.split()[0] for column in STATISTICS.split(", ")]

    def prepare():
        return lambda ids, texts: dict(zip(names, zip(*map(text_statistics, texts), strict=True), strict=True))

    return map_texts(docs, prepare, STATISTICS)


def features(rows: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: shares and means that do not grow with the length of the text."""
    words, chars = rows["n_words"].clip(lower=1), rows["word_chars"].clip(lower=1)
    columns = (
        rows["word_chars"] / words,
        rows["n_symbols"] / chars,
        rows["n_dup_lines"] / rows["n_lines"].clip(lower=1),
        rows["n_repeat_words"] / words,
        rows["n_upper"] / chars,
        rows["n_marks"] / chars,
    )
    return np.column_stack(columns).astype(np.float64)


def mean_path(n: int) -> float:
    """The mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(sample: np.ndarray, n_trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> dict[str, np.ndarray]:
    """Isolation trees as arrays over their nodes; a leaf points to itself and holds its path length.

    A split lies anywhere in the range that the feature can take, from 0 to the node's largest value and
    a margin beyond it, so that values which no sampled document has end up in leaves of their own.
    """
    rng = np.random.default_rng(seed)
    feature, cut, left, right, length, roots = [], [], [], [], [], []
    low, high = sample.min(axis=0), sample.max(axis=0)
    margin = np.maximum(high - low, 1e-3)

    def add(rows: np.ndarray, lows: np.ndarray, highs: np.ndarray, depth: int, limit: int) -> int:
        node = len(feature)
        for column, value in ((feature, 0), (cut, np.inf), (left, node), (right, node), (length, depth + mean_path(len(rows)))):
            column.append(value)
        if depth < limit and len(rows) > 1:
            k = int(rng.integers(rows.shape[1]))
            at = rng.uniform(lows[k], highs[k])
            below = rows[:, k] < at
            down, up = highs.copy(), lows.copy()
            down[k] = up[k] = at
            feature[node], cut[node] = k, at
            left[node] = add(rows[below], lows, down, depth + 1, limit)
            right[node] = add(rows[~below], up, highs, depth + 1, limit)
        return node

    limit = math.ceil(math.log2(max(tree_rows, 2))) + 4
    for _ in range(n_trees):
        rows = sample[rng.permutation(len(sample))[:tree_rows]]
        roots.append(add(rows, low - margin, high + margin, 0, limit))
    names = ("feature", "cut", "left", "right", "length", "roots")
    return {name: np.array(x) for name, x in zip(names, (feature, cut, left, right, length, roots), strict=True)}


def anomaly(forest: dict[str, np.ndarray], x: np.ndarray, tree_rows: int = TREE_ROWS) -> np.ndarray:
    """The anomaly score of each row, 0 to 1: 2 to the power of minus its mean path over the usual one."""
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for root in forest["roots"]:
        node = np.full(len(x), root)
        while True:
            goes_left = x[rows, forest["feature"][node]] < forest["cut"][node]
            after = np.where(goes_left, forest["left"][node], forest["right"][node])
            if (after == node).all():
                break
            node = after
        total += forest["length"][node]
    return 2.0 ** (-total / len(forest["roots"]) / mean_path(tree_rows))


def best_cut(counts: pd.DataFrame, max_false_rejects: float = MAX_FALSE_REJECTS) -> float:
    """The score above which a document is rejected, from ``step, quality, count`` of labelled documents.

    Of all cuts that reject at most the given share of the accepted documents, it is the middle of those
    that reject the most of the others; infinity if there are no labelled documents of either kind.
    """
    table = np.zeros((SCORE_STEPS + 2, 2))
    np.add.at(table, (counts["step"].to_numpy(int), counts["quality"].to_numpy(int)), counts["count"].to_numpy(float))
    bad, good = table[:, 0], table[:, 1]
    if not bad.sum() or not good.sum():
        return math.inf
    rejected_bad, rejected_good = bad[::-1].cumsum()[::-1], good[::-1].cumsum()[::-1]  # at this step or above
    gain = np.where(rejected_good <= max_false_rejects * good.sum(), rejected_bad, -1)
    best = np.flatnonzero(gain == gain.max())
    return float(best[0] + best[-1]) / 2 / SCORE_STEPS


def apply_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = TREES * 64) -> DataFrame:
    """Statistics and verdict of every document: ``doc_id``, ``STATISTICS``, ``base_failed, anomaly, kept``.

    ``base_failed`` marks documents with fewer than 50 words or with over half of their words repeated.
    The others are kept if their anomaly score is below the calibrated cut. ``labels`` has ``doc_id`` and
    ``quality`` (1 accepted, 0 not); of several labels of a document the lowest counts. The forest
    grows on at most ``sample_rows`` accepted documents, chosen by a hash of the id; all labelled
    documents take part in the calibration. If there are none, the fixed limits decide alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = document_statistics(docs).withColumn("base_failed", failed).checkpoint()  # texts are read once
    marks = labels.filter("quality in (0, 1)").groupBy(F.col("doc_id").cast("long")).agg(F.min("quality").alias("quality"))
    labelled = counted.filter("not base_failed").join(marks, "doc_id")
    sample = hash_sample(labelled.filter("quality = 1"), "doc_id", sample_rows).toPandas()
    if sample.empty:
        return counted.select("*", F.lit(0.0).alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    forest = grow_forest(features(sample))

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(anomaly(forest, features(rows)))

    scored = score(F.struct(*[column.split()[0] for column in STATISTICS.split(", ")]))
    steps = labelled.select(F.round(scored * SCORE_STEPS).cast("int").alias("step"), "quality").groupBy("step", "quality").count()
    cut = best_cut(steps.toPandas())
    return counted.withColumn("anomaly", scored).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < F.lit(cut)))
