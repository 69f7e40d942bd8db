"""Removal of repeated passages, found by winnowing over line hashes.

A window is the shortest run of lines from a given line on that has 50 words or more. Each window selects the line
with its smallest hash. Two texts that share a run of 50 words share a window of it, so both select the same line in
it. At least half of the run lies on one side of that line, so the 25 words from it on, or those up to it, are the
same in both texts. Only these two fingerprints of each selected line are joined, with the place where they first
occur. The match is extended line by line both ways, and the later run is deleted if it has 50 words.

Lines without words take no part; those inside a deleted run go with it. Each step is a DataFrame operation. Texts
are read once to hash their lines and once to drop lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rategraph.operators.skew import lookup_join
from rategraph.session import ensure_checkpoint_dir

MIN_RUN_WORDS = 50
# tasks over which the occurrences of one fingerprint are spread, as a third of all texts may share it
FINGERPRINT_SALTS = 32


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, body, line, hash, words`` for each line with a word of each text; ``body`` is the text's hash."""
    whole = docs.select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
    return whole.select(
        "doc_id", "body", "line", F.xxhash64("value").alias("hash"), F.regexp_count("value", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")
    ).filter("words > 0")


def selected_lines(lines: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """The lines that windows select: ``doc_id, body, line, prints, ahead, behind``.

    ``prints`` holds the line's fingerprints. ``ahead`` and ``behind`` list the line itself and those that begin within
    ``min_words`` words after it, or end within so many before it: each with its ``hash``, its ``line``, and the
    text's words before (``first``) and up to its end (``last``).
    """
    text = Window.partitionBy("doc_id", "body")
    # repeated rows of a document are one document here
    once = lines.repartition("doc_id", "body").dropDuplicates(["doc_id", "body", "line"])
    placed = once.withColumn("last", F.sum("words").over(text.orderBy("line"))).withColumn("first", F.col("last") - F.col("words"))
    # every line has a word, so its first and its last word order the lines as well
    by_first, by_last = text.orderBy("first"), text.orderBy("last")
    window = by_first.rangeBetween(0, min_words - 1)
    here = F.struct("hash", "line", "first", "last")
    whole = F.when(F.max("last").over(window) - F.col("first") >= min_words, F.min(F.struct("hash", "first")).over(window))
    picked = placed.withColumns({
        "pick": whole["first"], "on": F.collect_list(here).over(window), "back": F.collect_list(here).over(by_last.rangeBetween(1 - min_words, 0))
    })
    picks = F.collect_list("pick").over(by_first.rangeBetween(1 - min_words, 0))
    ahead = F.concat(F.array(here), F.coalesce(F.lead("on").over(by_first), F.array()))
    behind = F.concat(F.array(here), F.reverse(F.coalesce(F.lag("back").over(by_first), F.array())))
    found = picked.select(
        "doc_id", "body", "line", "first", "last", F.array_contains(picks, F.col("first")).alias("selected"), ahead.alias("ahead"), behind.alias("behind")
    ).filter("selected")
    half = min_words // 2

    def fingerprint(side: str, distance: Column, size: Column) -> Column:
        own = F.filter(side, lambda x: distance(x) < half)
        return F.when(size(F.element_at(own, -1)) >= half, F.xxhash64(F.lit(side), F.transform(own, lambda x: x["hash"])))

    prints = F.array_compact(F.array(
        fingerprint("ahead", lambda x: x["first"] - F.col("first"), lambda x: x["last"] - F.col("first")),
        fingerprint("behind", lambda x: F.col("last") - x["last"], lambda x: F.col("last") - x["first"]),
    ))
    return found.select("doc_id", "body", "line", prints.alias("prints"), "ahead", "behind")


def repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Runs of lines that occur earlier in the corpus: ``doc_id, body, line, length``; they may overlap.

    Earlier means in a document of smaller id, or further up in the same text.
    """
    place = F.struct("doc_id", "body", "line").alias("place")
    chosen = selected_lines(hashed_lines(docs), min_words).select(place, "prints", "ahead", "behind").checkpoint()
    prints = chosen.select("place", F.explode("prints").alias("print"))
    first = prints.groupBy("print").agg(F.min("place").alias("origin"), F.count("*").alias("n")).filter("n > 1").drop("n")
    repeated = lookup_join(prints, first, on="print", salt_cols=["place"], n_salts=FINGERPRINT_SALTS, how="inner")
    later = repeated.filter("place > origin").select("place", "origin").distinct().join(chosen.drop("prints"), "place")
    origins = chosen.select(F.col("place").alias("origin"), *[F.transform(side, lambda x: x["hash"]).alias(f"origin_{side}") for side in ("ahead", "behind")])
    matches = lookup_join(later, origins, on="origin", salt_cols=["place"], n_salts=FINGERPRINT_SALTS, how="inner")

    def last_equal(side: str) -> Column:
        same = F.zip_with(side, f"origin_{side}", lambda own, other: F.coalesce(own["hash"] == other, F.lit(False)))
        ends = F.array_position(same, False)
        return F.get(side, F.when(ends == 0, F.size(side)).otherwise(ends - 1).cast("int") - 1)

    runs = matches.select("place.doc_id", "place.body", last_equal("behind").alias("top"), last_equal("ahead").alias("end"))
    runs = runs.filter(F.col("end.last") - F.col("top.first") >= min_words)
    return runs.select("doc_id", "body", F.col("top.line").alias("line"), (F.col("end.line") - F.col("top.line") + 1).alias("length")).distinct()


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated passages deleted from ``text``, and ``dropped_lines`` added.

    A passage is a run of whole lines with ``min_words`` words or more. Its first occurrence stays, so every
    line that the corpus has is still there once. All rows stay, with an empty text if nothing is left; null
    and empty texts do not change. Rows that agree in id and text count as one document and stay equal. Other
    columns pass through; ``dropped_lines`` replaces a column of that name.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    runs = repeated_runs(docs, min_words).groupBy("doc_id", "body").agg(F.collect_set(F.struct("line", "length")).alias("runs"))
    lines = F.flatten(F.transform("runs", lambda run: F.sequence(run["line"], run["line"] + run["length"] - 1)))
    cuts = runs.select("doc_id", "body", F.array_sort(F.array_distinct(lines)).alias("cut"))
    # the stretches between deleted lines, as a first line counted from 1 and a length
    stretches = F.zip_with(
        F.concat(F.array(F.lit(-1)), "cut"), F.concat("cut", F.array(F.lit(1 << 30))), lambda a, b: F.struct((a + 2).alias("from"), (b - a - 1).alias("n"))
    )
    cuts = cuts.select("doc_id", "body", F.size("cut").alias("dropped"), stretches.alias("stretches"))
    # the row travels as one column, so that its names cannot clash with those used here
    others = [column for column in docs.columns if column not in ("text", "dropped_lines")]
    whole = docs.select(F.struct(*others).alias("row"), F.xxhash64("text").alias("hashed"), "text")
    joined = whole.join(cuts, whole["row.doc_id"].eqNullSafe(cuts["doc_id"]) & (whole["hashed"] == cuts["body"]), "left")
    joined = joined.withColumn("lines", F.split("text", "\n"))
    kept = F.flatten(F.transform("stretches", lambda stretch: F.slice("lines", stretch["from"], stretch["n"])))
    text = F.array_join(F.coalesce(kept, "lines"), "\n").alias("text")
    dropped = F.coalesce("dropped", F.lit(0)).alias("dropped_lines")
    return joined.select("row", text, dropped).select("row.*", "text", "dropped_lines").select(*[column for column in docs.columns if column != "dropped_lines"], "dropped_lines")
