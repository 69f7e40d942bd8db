"""SimHash near-duplicate groups by exact comparison of fingerprint tiles.

Every text gets a 64-bit fingerprint: the majority bits of its shingles' hashes. Texts whose
fingerprints differ in at most ``max_distance`` bits are linked, and linked texts form groups.

The distinct fingerprints are dealt into tiles of bounded size that share their population count. Two
fingerprints differ in at least as many bits as their population counts do, so tile pairs whose counts
lie further apart than the distance are skipped. All other tile pairs are compared in full with numpy.
A tile pair returns a spanning forest of its links, not the links themselves, so a large group of
near copies returns about as many rows as it has members.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rategraph.llm.texts import map_texts
from rategraph.operators.graph import connected_components
from rategraph.operators.skew import lookup_join
from rategraph.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# a tile is sent to each of its partners, so fewer and larger tiles mean fewer copies; one takes 1.6 MB
TILE_ROWS = 100_000
# rows of a tile that are compared with the other tile at a time
STRIP_ROWS = 16
# tasks over which the rows of one fingerprint are spread, as it may hold a third of all rows
GROUP_SALTS = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of fewer
    words than a shingle is one shingle. A bit is set if over half of all shingles, repeats included,
    have it in their XXH64.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist(), strict=False)]
    bits = np.unpackbits(np.array(hashes or [digest(joined, HASH_SEED)], ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def spanning_links(left: np.ndarray, right: np.ndarray | None, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within the distance, as positions (node, root) in left + right.

    Compares ``left`` with ``right``, or with itself if ``right`` is None.
    """
    nodes = left if right is None else np.concatenate([left, right])
    other, shift = (left, 0) if right is None else (right, len(left))
    root = np.arange(len(nodes))
    for start in range(0, len(left), STRIP_ROWS):
        near = np.bitwise_count(left[start : start + STRIP_ROWS, None] ^ other[None, :]) <= max_distance
        for row in np.flatnonzero(near.sum(axis=1) > (right is None)):  # alone, a row meets itself
            roots = np.unique(np.append(root[np.flatnonzero(near[row]) + shift], root[start + row]))
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return linked, root[linked]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``src, dst`` between the ids of distinct fingerprints ``id, bits`` that connect all near ones."""
    counts = dict(prints.groupBy(F.bit_count("bits").alias("n")).count().collect())  # 65 rows at most
    tiles = [(n, block) for n in sorted(counts) for block in range(math.ceil(counts[n] / tile_rows))]
    first = {n: next(i for i, tile in enumerate(tiles) if tile[0] == n) for n in counts}
    blocks = F.create_map(*[F.lit(x) for n in counts for x in (n, math.ceil(counts[n] / tile_rows))] or [F.lit(0), F.lit(1)])
    firsts = F.create_map(*[F.lit(x) for n in counts for x in (n, first[n])] or [F.lit(0), F.lit(0)])
    count = F.bit_count("bits")
    tile = firsts[count] + F.pmod(F.xxhash64("id"), blocks[count]).cast("int")
    packed = (
        prints.groupBy(tile.alias("tile"), count.alias("n")).agg(F.collect_list(F.struct("id", "bits")).alias("rows"))
        .select("tile", "n", F.col("rows.id").alias("ids"), F.col("rows.bits").alias("prints"))
    )
    # the partners of a tile: those whose population count is within the distance
    low = F.lit(0) + F.array_min(F.filter(F.map_keys(firsts), lambda k: k >= F.col("n") - max_distance))
    high = F.array_max(F.filter(F.map_keys(firsts), lambda k: k <= F.col("n") + max_distance))
    partner = F.explode(F.sequence(firsts[low], firsts[high] + blocks[high] - 1)).alias("partner")
    paired = packed.select("tile", "ids", "prints", partner).select(
        F.least("tile", "partner").alias("a"), F.greatest("tile", "partner").alias("b"), "tile", "ids", "prints"
    )

    def compare(tiles: pd.DataFrame) -> pd.DataFrame:
        tiles = tiles.sort_values("tile")
        sides = [np.asarray(x, np.int64).view(np.uint64) for x in tiles["prints"]]
        ids = np.concatenate([np.asarray(x, np.int64) for x in tiles["ids"]])
        node, root = spanning_links(sides[0], sides[1] if len(sides) > 1 else None, max_distance)
        return pd.DataFrame({"src": ids[node], "dst": ids[root]})

    return paired.groupBy("a", "b").applyInPandas(compare, "src long, dst long")


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Near-duplicate groups: ``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest id that links lead to, the
    document's own included. Null, empty and wordless texts have fingerprint zero and are linked like
    any other. A row without an id keeps its fingerprint and gets the component of its fingerprint,
    or null if no row with an id shares it.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def prepare():
        return lambda ids, texts: {"bits": [fingerprint(text, shingle_words) for text in texts]}

    marked = map_texts(docs, prepare, "bits long").checkpoint()  # texts are read once
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("id")).filter("id is not null")
    links = near_links(prints, max_distance, tile_rows).distinct()
    groups = connected_components(links).select(F.col("vertex").alias("id"), "component")
    named = prints.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    found = lookup_join(marked, named, on="bits", salt_cols=["doc_id"], n_salts=GROUP_SALTS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
