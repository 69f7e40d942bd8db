"""A quality classifier that attends to passages: gated attention for multiple-instance learning.

A document is a bag of passages with one label for the bag. Each passage is encoded, a gated attention
layer weighs the passages against each other, and the weighted sum of their codes is scored. All layers
are learned together from the documents' labels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rategraph.llm.texts import hash_sample, map_texts

PASSAGE_WORDS = 128
BYTE_PAIR_BINS = 256
SIZE = BYTE_PAIR_BINS + 3
CODE_SIZE = 32
ATTENTION_SIZE = 16
SAMPLE_DOCS = 6000
MIN_EPOCHS, MIN_STEPS = 12, 1200
BATCH_DOCS = 64
LEARNING_RATE = 0.003


def encode_inputs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row per passage of at most 128 words, and each text's first row; a wordless text has one row.

    A row holds the square roots of the shares of hashed byte pairs, then the passage's share of a full
    one, its share of distinct words and the document's length on a log scale.
    """
    passages, extra, starts = [], [], []
    for text in texts:
        words = text.encode().split()
        starts.append(len(passages))
        for i in range(0, max(len(words), 1), PASSAGE_WORDS):
            own = words[i : i + PASSAGE_WORDS]
            passages.append(b" ".join(own) + b" ")
            extra.append((len(own) / PASSAGE_WORDS, len(set(own)) / max(len(own), 1), np.log1p(len(words)) / 10))
    data = np.frombuffer(b"".join(passages), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(passages)), [len(passage) for passage in passages])
    pairs = ((data[:-1] * 256 + data[1:]) * np.uint32(2654435761)) >> 24
    counts = np.bincount(owner[:-1] * BYTE_PAIR_BINS + pairs, minlength=len(passages) * BYTE_PAIR_BINS)
    shares = counts.reshape(-1, BYTE_PAIR_BINS) / np.bincount(owner, minlength=len(passages))[:, None]
    return np.hstack([np.sqrt(shares), extra]).astype(np.float32), np.array(starts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """All layers for a batch of bags, whose passages are the rows from one start to the next."""
    bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    code = np.tanh(x @ model["encode"] + model["shift"])
    view, gate = np.tanh(code @ model["view"]), _sigmoid(code @ model["gate"])
    raw = (view * gate) @ model["weigh"]
    raw = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
    weight = raw / np.add.reduceat(raw, starts)[bag]
    mixed = np.add.reduceat(code * weight[:, None], starts)
    return {"bag": bag, "code": code, "view": view, "gate": gate, "weight": weight, "mixed": mixed, "score": _sigmoid(mixed @ model["rate"] + model["base"])}


def gradients(model: dict, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """The gradients of the mean cross-entropy by layer."""
    at = forward(model, x, starts)
    bag, code, view, gate, weight = (at[name] for name in ("bag", "code", "view", "gate", "weight"))
    error = (at["score"] - labels) / len(labels)
    mixed = error[:, None] * model["rate"]
    by_weight = (code * mixed[bag]).sum(axis=1)
    raw = weight * (by_weight - np.add.reduceat(weight * by_weight, starts)[bag])
    attention = raw[:, None] * model["weigh"]
    by_view, by_gate = attention * gate * (1 - view**2), attention * view * gate * (1 - gate)
    by_code = (weight[:, None] * mixed[bag] + by_view @ model["view"].T + by_gate @ model["gate"].T) * (1 - code**2)
    return {
        "encode": x.T @ by_code, "shift": by_code.sum(axis=0), "view": code.T @ by_view, "gate": code.T @ by_gate,
        "weigh": (view * gate).T @ raw, "rate": at["mixed"].T @ error, "base": error.sum(),
    }


def fit(x: np.ndarray, starts: np.ndarray, labels: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Learn all layers by Adam over shuffled batches of bags."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (SIZE, CODE_SIZE), "view": (CODE_SIZE, ATTENTION_SIZE), "gate": (CODE_SIZE, ATTENTION_SIZE), "weigh": ATTENTION_SIZE, "rate": CODE_SIZE}
    model = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    model |= {"shift": np.zeros(CODE_SIZE, np.float32), "base": np.float32(0)}
    mean, spread = {name: 0.0 for name in model}, {name: 0.0 for name in model}
    ends, step = np.append(starts[1:], len(x)), 0
    batches = -(-len(starts) // BATCH_DOCS)
    for _ in range(max(MIN_EPOCHS, -(-MIN_STEPS // batches))):
        order = rng.permutation(len(starts))
        for i in range(0, len(order), BATCH_DOCS):
            own = order[i : i + BATCH_DOCS]
            rows = np.concatenate([np.arange(starts[k], ends[k]) for k in own])
            own_starts = np.append(0, np.cumsum(ends[own] - starts[own])[:-1])
            step += 1
            for name, slope in gradients(model, x[rows], own_starts, labels[own]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                model[name] = (model[name] - LEARNING_RATE * change).astype(np.float32)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, sample_docs: int = SAMPLE_DOCS) -> dict | None:
    """The model learned from at most ``sample_docs`` labelled documents, chosen by a hash of the id.

    ``may_learn`` is a condition on ``labels``, which has ``doc_id`` and ``quality`` (0 or 1). Returns None
    if no such document has a label.
    """
    usable = labels.filter(may_learn & F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), "quality")
    chosen = hash_sample(usable, "doc_id", sample_docs)
    marks = dict(chosen.collect())
    sample = docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def prepare():
        def compute(ids: list, texts: list[str]) -> dict:
            x, starts = encode_inputs(texts)
            return {"rows": [part.tobytes() for part in np.split(x.astype(np.float16), starts[1:])]}

        return compute

    found = map_texts(sample, prepare, "rows binary").collect()
    if not found:
        return None
    found.sort(key=lambda row: (row["doc_id"], row["rows"]))
    bags = [np.frombuffer(row["rows"], np.float16).reshape(-1, SIZE) for row in found]
    starts = np.append(0, np.cumsum([len(bag) for bag in bags])[:-1])
    return fit(np.concatenate(bags).astype(np.float32), starts, np.array([marks[row["doc_id"]] for row in found], np.float32))


def score_quality(docs: DataFrame, model: dict | None) -> DataFrame:
    """The quality of every document: ``doc_id, score``, from 0 to 1, one row per row.

    A null, empty or wordless text is scored as one empty passage. Without a model every score is 0.5.
    """

    def prepare():
        def compute(ids: list, texts: list[str]) -> dict:
            return {"score": forward(model, *encode_inputs(texts))["score"].astype(float) if model else [0.5] * len(texts)}

        return compute

    return map_texts(docs, prepare, "score double")
