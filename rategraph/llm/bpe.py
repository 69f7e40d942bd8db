"""Byte-level BPE encoding and decoding by replaying the merges over all words of a slice at once.

Texts are split into pieces by the vocabulary's pattern, and each distinct piece is encoded once. An
inverted index leads from every adjacent token pair to the places where it stands. The merges are
then applied in rank order to all of their places, and only the two neighbours of a merged pair are
re-indexed. The work grows with the number of merges that happen, not with the vocabulary.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rategraph.llm.texts import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# distinct pieces whose ids a task remembers between slices
CACHED_PIECES = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file's tokens and ranks: lines of a base64 token, a blank and a rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def replay_merges(pieces: Iterable[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The token ids of each piece, with every merge applied in rank order to all pieces together.

    A piece that is a token itself is that token. Equal pairs that overlap merge from the left. If a
    merge makes a pair of lower rank, that pair goes first, as it would in the piece alone.
    """
    tokens: list[bytes | None] = []
    spans = []
    for piece in pieces:
        start = len(tokens)
        if piece in ranks:
            tokens.append(piece)
        else:
            tokens.extend(piece[i : i + 1] for i in range(len(piece)))
        spans.append((start, len(tokens)))
        tokens.append(None)  # a border that no pair crosses
    after = list(range(1, len(tokens) + 1))
    before = list(range(-1, len(tokens) - 1))
    places: dict[int, list[int]] = defaultdict(list)
    rank_of = ranks.get
    for i in range(len(tokens) - 1):
        left, right = tokens[i], tokens[i + 1]
        if left is not None and right is not None and (rank := rank_of(left + right)) is not None:
            places[rank].append(i)
    by_rank = {rank: token for token, rank in ranks.items()} if places else {}
    queue = list(places)
    heapify(queue)
    while queue:
        rank = heappop(queue)
        found = places.pop(rank, None)
        if not found:
            continue
        merged = by_rank[rank]
        found.sort()
        for n, i in enumerate(found):
            # a border ends every piece, so there is a place after each token, and tokens[-1] is a border too
            left = tokens[i]
            if left is None or (right := tokens[j := after[i]]) is None or left + right != merged:
                continue  # a neighbour's merge has used up this place
            tokens[i], tokens[j] = merged, None
            k = after[i] = after[j]
            before[k] = i
            lowest, h = rank, before[i]
            if (left := tokens[h]) is not None and (new := rank_of(left + merged)) is not None:
                if new not in places:
                    heappush(queue, new)
                places[new].append(h)
                if new < lowest:
                    lowest = new
            if (right := tokens[k]) is not None and (new := rank_of(merged + right)) is not None:
                if new not in places:
                    heappush(queue, new)
                places[new].append(i)
                if new < lowest:
                    lowest = new
            if lowest < rank:
                places[rank].extend(found[n + 1 :])
                heappush(queue, rank)
                break
    return [[ranks[token] for token in tokens[start:end] if token is not None] for start, end in spans]


def decode_all(packed: list[bytes], vocabulary: pa.LargeBinaryArray) -> list[bytes]:
    """The bytes that each packed id list stands for; ``vocabulary`` holds the token of every id."""
    found = vocabulary.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
    _, offsets, data = found.buffers()
    if data is None or not len(found):
        return [b""] * len(packed)
    ends = np.frombuffer(offsets, "<i8")[np.cumsum([0] + [len(x) // 4 for x in packed])].tolist()
    text = data.to_pybytes()
    return [text[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True)]


def bpe_round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text, then decode its ids: ``doc_id, n_tokens, ids, decoded``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and ``decoded`` the bytes
    that they stand for. A null text counts as empty and has no tokens. Rows are handled one by one,
    so repeated ids and texts give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    def prepare():
        own = shared.value
        by_rank = {rank: token for token, rank in own.items()}
        vocabulary = pa.array([by_rank.get(rank) for rank in range(max(by_rank, default=-1) + 1)], pa.large_binary())
        split = regex.compile(SPLIT_PATTERN).findall
        known: dict[str, bytes] = {}

        def compute(ids: list, texts: list[str]) -> dict:
            if len(known) > CACHED_PIECES:
                known.clear()
            words = [split(text) for text in texts]
            new = list({word for found in words for word in found if word not in known})
            encoded = replay_merges([word.encode() for word in new], own)
            known.update((word, np.array(got, "<u4").tobytes()) for word, got in zip(new, encoded, strict=True))
            packed = [b"".join([known[word] for word in found]) for found in words]
            return {"n_tokens": [len(x) // 4 for x in packed], "ids": packed, "decoded": decode_all(packed, vocabulary)}

        return compute

    return map_texts(docs, prepare, "n_tokens long, ids binary, decoded binary")

