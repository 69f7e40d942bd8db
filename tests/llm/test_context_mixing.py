"""The language model predicts running text: word order counts, and probabilities add up to one."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rategraph.llm import context_mixing as M


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in which every word has a fixed follower most of the time."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijé中", k=rng.randint(2, 7))) for _ in range(60)]
    texts = []
    for _ in range(120):
        at, own = rng.randrange(60), []
        for _ in range(80):
            own.append(words[at])
            at = (at + 1) % 60 if rng.random() < 0.9 else rng.randrange(60)
        texts.append(" ".join(own))
    texts += [None, "", " \n ", "\x00 \x7f", " ".join(rng.sample(texts[100].split(), 80))]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


@pytest.fixture(scope="module")
def model(docs):
    training = F.col("doc_id") < 100
    return M.train(docs, training, M.count_words(docs, training))


def test_a_shuffled_text_is_less_likely(docs):
    rows = {row["doc_id"]: row for row in M.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert len(rows) == 125 and rows[124]["base_score"] == pytest.approx(rows[100]["base_score"])
    assert rows[100]["score"] > rows[124]["score"] + 20
    assert all(rows[i]["score"] > rows[i]["base_score"] for i in range(100, 120))  # held out
    assert rows[120]["score"] == rows[121]["score"] == rows[122]["score"] < 0


def test_probabilities_of_the_next_byte_add_up_to_one(model):
    for start in (b"", b"ab", b"bad cab \xc3"):
        texts = [M.PADDING * M.REACH + start + bytes([byte]) for byte in range(256) if byte != M.PADDING[0]]
        before, *after = M.text_bits(model, [M.PADDING * M.REACH + start, *texts])
        assert 0.999 < sum(2.0 ** (before - np.array(after))) < 1 + 1e-6


def test_bits_do_not_depend_on_what_is_scored_together(model, docs, monkeypatch):
    texts = [M.running_text(M.text_words(row["text"] or "")) for row in docs.collect()]
    together = M.text_bits(model, texts)
    monkeypatch.setattr(M, "PIECE", 37)
    assert together == pytest.approx(np.concatenate([M.text_bits(model, [text]) for text in texts]), rel=1e-5)


def test_the_mixer_learns_from_every_training_text(spark, monkeypatch):
    docs = spark.range(1200).selectExpr("id AS doc_id", "concat('word ', id % 7, ' and ', id) AS text")
    learned, learn = [], M.learn_mixer
    monkeypatch.setattr(M, "learn_mixer", lambda texts, *rest: learned.append(texts.count()) or learn(texts, *rest))
    assert M.score_texts(docs, F.col("doc_id") % 5 != 1).count() == 1200
    assert learned == [960]
