"""Spelling variants against a comparison of all word pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from rategraph.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n long, form string"


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts):
    """Every row as the operator should return it, from all pairs of words."""
    n = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda x: x.group().lower(), run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            n[word if h % 199 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    n = {word: k for word, k in n.items() if len(word) >= 6 and k >= 5}
    near = {word: [other for other in n if one_edit_apart(word, other)] for word in n}
    best = {word: min(found, key=lambda x: (-n[x], x)) for word, found in near.items() if found}
    form = {word: other for word, other in best.items() if n[other] >= 5 * n[word]}
    result = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        result.add((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return result


def made_up_texts():
    """Made-up words with misspelt copies, some of them misspelt again, in texts of many lengths."""
    rng = random.Random(11)
    stems = ["".join(rng.choices("abcdeéøÉ", k=rng.choice([6, 7, 8, 12]))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa"]
    words = []
    for stem in stems:
        words += [stem.upper() if rng.random() < 0.1 else stem] * rng.choice([5, 40, 400])
        for _ in range(4):
            at = rng.randrange(len(stem))
            other = stem[:at] + rng.choice(["", "b", "zz", "ß" + stem[at]]) + stem[at + 1 :]
            words += [other] * rng.choice([4, 5, 30])
            words += [other[1:]] * 6
    rng.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "x" * 100_000, "Ünïcode 日本語 word1word"]


def test_variants_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "a", 1, "b") for i, text in enumerate(texts)], SCHEMA)
    expected = plain_variants(texts)
    assert sum(root != form for _, form, root, *_ in expected if form) > 3  # chains of forms occur
    for limits in ({}, {"cell_words": 8}, {"cell_words": 4, "sample_words": 40}):
        got = spelling_variants(docs, **limits).collect()
        assert len(got) == len(expected) and {tuple(row) for row in got} == expected


def test_no_words_and_null_ids(spark):
    rows = [(None, None, "a", 1, "b"), (None, "short", "a", 1, "b"), (None, "longer " * 5, "a", 1, "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert spelling_variants(docs.limit(2)).collect() == []
    assert [tuple(row) for row in spelling_variants(docs).collect()] == [("longer", None, "longer", 5, 0, None)]


def test_cells_hold_every_near_word_of_a_large_vocabulary(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.choices(["an", "re", "ti", "lo", "é"], k=4)) for _ in range(600)})
    found = near_words(spark.createDataFrame([(word, 1) for word in words], "word string, n long"), 16, 100)
    got = {row["word"]: row["n_near"] for row in found.filter(F.col("n_near") > 0).collect()}
    expected = {word: sum(one_edit_apart(word, other) for other in words) for word in words}
    assert got == {word: n for word, n in expected.items() if n}
