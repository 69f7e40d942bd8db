"""Encoding by a word BPE vocabulary with reuse of text chunks that documents share.

Texts are cut where a rolling hash over the last characters meets a condition, so that a passage is cut in the
same places wherever it stands. What lies between a chunk's first and last blank is encoded once and remembered
for all later texts of the task. A word that a cut has split is encoded anew, together with as many of the
following chunks as it takes to reach a blank. No token of this kind of vocabulary crosses a blank, so there the
repaired join agrees exactly with an encoding of the whole text. For the same reason a new chunk is put together
from its words, of which only those that the task has not met yet go through the tokenizer.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rategraph.llm.texts import map_texts, slices

# characters that the rolling hash covers, as a power of two
HASHED_CHARS = 16
# one position in so many ends a chunk
MEAN_CHUNK = 512
MIN_CHUNK = 64
# characters of chunks and of words whose ids a task remembers
CACHED_CHARS = 16_000_000
# characters that the tokenizer receives at a time, unless one word has more
BATCH_CHARS = 500_000
BLANK = "[ \t\n\r]"
_AROUND_BLANKS = re.compile(f"([^{BLANK[1:-1]}]*)((?:.*{BLANK})?)([^{BLANK[1:-1]}]*)", re.DOTALL).fullmatch


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end; each place but the last depends only on the characters near it."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint32(1)
    hashed, factor, width = codes * np.uint32(0x9E3779B1), 0x85EBCA6B, 1
    while width < HASHED_CHARS:
        earlier = np.zeros_like(hashed)
        earlier[width:] = hashed[:-width]
        hashed, factor, width = hashed + earlier * np.uint32(factor), factor * factor % 2**32, 2 * width
    ends, last = [], 0
    for end in np.flatnonzero(hashed < 2**32 // MEAN_CHUNK) + 1:
        if end - last >= MIN_CHUNK:
            ends.append(last := int(end))
    return ends if last == len(text) else [*ends, len(text)]


def reusable_parts(text: str) -> list[str]:
    """The text as words at chunk joins and chunk interiors in turn, each cut at a blank."""
    parts, word, start = [], [], 0
    for end in chunk_ends(text):
        head, inside, tail = _AROUND_BLANKS(text[start:end]).groups()
        word.append(head)
        if inside:
            parts += ["".join(word), inside]
            word = [tail]
        start = end
    return [part for part in [*parts, "".join(word)] if part]


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer, from its JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def chunked_round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every text, then decode its ids: ``doc_id, n_tokens, ids, decoded``.

    ``definition`` is a tokenizer's JSON text; its truncation, padding and added tokens at the ends are not
    used. It must have no decoder and no token that holds a blank, else ValueError. ``ids`` holds little-endian
    unsigned 32-bit integers, and ``decoded`` the tokens with a blank between them. A null text counts as
    empty and has no tokens. Rows are handled one by one, so repeated ids and texts give repeated rows.
    """
    tokenizer = Tokenizer.from_str(definition)
    if tokenizer.decoder is not None or any(re.search(BLANK, token) for token in tokenizer.get_vocab()):
        raise ValueError("the tokenizer must have no decoder and no token with a blank in it")
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # as large as the vocabulary

    def prepare():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        own = Tokenizer.from_str(shared.value)
        own.no_truncation()
        own.no_padding()
        names = {i: token for token, i in own.get_vocab().items()}
        chunks: dict[str, bytes] = {}
        words: dict[bytes, bytes] = {}

        def encode_words(new: list[bytes]) -> None:
            for start, end in slices(new, BATCH_CHARS):
                found = own.encode_batch_fast([word.decode() for word in new[start:end]], add_special_tokens=False)
                words.update((word, np.array(x.ids, "<u4").tobytes()) for word, x in zip(new[start:end], found, strict=True))

        def compute(ids: list, texts: list[str]) -> dict:
            for cache in (chunks, words):
                if sum(map(len, cache)) > CACHED_CHARS:
                    cache.clear()
            parts = [reusable_parts(text) for text in texts]
            new = list({part for found in parts for part in found if part not in chunks})
            split = [part.encode().split() for part in new]
            encode_words(list({word for found in split for word in found if word not in words}))
            chunks.update((part, b"".join([words[word] for word in found])) for part, found in zip(new, split, strict=True))
            packed = [b"".join([chunks[part] for part in found]) for found in parts]
            decoded = [" ".join([names[i] for i in np.frombuffer(x, "<u4").tolist()]) for x in packed]
            return {"n_tokens": [len(x) // 4 for x in packed], "ids": packed, "decoded": decoded}

        return compute

    return map_texts(docs, prepare, "n_tokens long, ids binary, decoded string")
