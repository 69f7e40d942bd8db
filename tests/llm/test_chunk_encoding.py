"""Chunked encoding against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rategraph.llm.chunk_encoding import chunk_ends, chunked_round_trip, read_tokenizer, reusable_parts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
rng = random.Random(4)
PROSE = " ".join("".join(rng.choices("abcdeéstn'.", k=rng.choice([2, 5, 9]))) for _ in range(3000))


def test_chunked_encoding_equals_the_library(spark):
    # made-up texts: split marks, blanks of all kinds, no blanks at all, and the names of special tokens
    texts = [
        None, "", " \n\t ", PROSE, "other start " + PROSE, "x" * 100_000, "日本語" * 2000, "é ́x <|endoftext|>a<|ENDOFTEXT|> don't 'S",
        " x\x1cy\x85z\xa0q w\x0b\x0cv " * 300, "ΑΣ İ" * 400, "tie tie", "tie tie", "<|startoftext|>" * 200,
    ]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")
    library = Tokenizer.from_file(PATH)
    for row in chunked_round_trip(docs, read_tokenizer(PATH)).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_shared_passages_give_the_same_chunks():
    one, other = reusable_parts(PROSE), reusable_parts("a start of another length " + PROSE)
    assert "".join(one) == PROSE and len(one) > 20
    assert len(set(one) & set(other)) >= len(one) - 3
    assert chunk_ends("") == [] and chunk_ends("ab") == [2]


def test_tokenizers_whose_tokens_cross_blanks_are_refused(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with pytest.raises(ValueError, match="blank"):
        chunked_round_trip(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    assert chunked_round_trip(docs, read_tokenizer(PATH)).collect() == []
