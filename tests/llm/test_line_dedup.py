"""Line dedup against a brute-force search for repeated runs, and on texts of very many lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rategraph.llm.line_dedup import drop_repeated_lines, hashed_lines, selected_lines

SCHEMA = "doc_id long, text string"


def plain_dedup(texts, min_words=50):
    """Each text without the lines of runs of ``min_words`` that also stand further up or in an earlier text."""
    lines = [[(i, line) for i, line in enumerate(text.split("\n")) if line.split()] for text in texts]
    dropped = []
    for d, own in enumerate(lines):
        cut = set()
        for e in range(d + 1):
            for shift in range(-len(lines[e]) + 1, len(own)):
                run = []
                for i in range(max(0, shift), len(own) + 1):
                    j = i - shift
                    if i < len(own) and j < len(lines[e]) and (e, j) < (d, i) and own[i][1] == lines[e][j][1]:
                        run.append(own[i])
                        continue
                    if sum(len(line.split()) for _, line in run) >= min_words:
                        cut.update(range(run[0][0], run[-1][0] + 1))
                    run = []
        dropped.append(cut)
    return ["\n".join(x for i, x in enumerate(text.split("\n")) if i not in cut) for text, cut in zip(texts, dropped, strict=True)]


def made_up_texts(common):
    """Made-up texts that share passages of many lengths, with blank lines and others from ``common`` between them."""
    rng = random.Random(7)
    line = lambda n: " ".join(rng.choice("abcdefgh") * rng.choice([2, 3, 5]) + str(rng.randrange(900)) for _ in range(n))
    passages = [[line(rng.choice([1, 6, 12, 30])) for _ in range(rng.choice([2, 5, 9]))] for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.choice([1, 2, 4])):
            parts += rng.choice([rng.choice(passages), [line(9) for _ in range(4)], [line(3), ""]])
            parts += rng.sample(common, rng.choice([0, 1])) + [line(2)]
        texts.append("\n".join(parts))
    return texts


def deduplicated(spark, texts):
    rows = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    return [row["text"] for row in sorted(rows)]


def test_dedup_equals_brute_force(spark):
    texts = made_up_texts(["", "  "])
    expected = plain_dedup(texts)
    assert sum(a != b for a, b in zip(texts, expected, strict=True)) > 20
    assert deduplicated(spark, texts) == expected


def test_common_lines_beside_passages(spark):
    # a match with the first occurrence may end before one with a later occurrence, but leaves no whole passage
    texts = made_up_texts(["a line that many texts share", "short", ""])
    found, expected = deduplicated(spark, texts), plain_dedup(texts)
    assert plain_dedup(found) == found
    for kept, least in zip(found, expected, strict=True):
        rest = iter(kept.split("\n"))
        assert all(line in rest for line in least.split("\n") if line)
    assert sum(a != b for a, b in zip(found, expected, strict=True)) < 10


def test_very_many_blank_or_short_lines(spark):
    passage = "\n".join(f"one{i} two{i} three{i} four{i} five{i} six{i}" for i in range(10))
    texts = ["\n" * 100_000, passage + "\n" * 100_000 + "end", "start\n" + passage.replace("\n", "\n\n \n"), "same\n" * 20_000]
    found = {row["doc_id"]: row["text"] for row in drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert [found[i] for i in range(3)] == [*texts[:2], "start"]
    assert len(found[3]) < 500


def test_only_window_minima_are_join_keys(spark):
    text = "\n".join(f"a{i} b{i} c{i} d{i} e{i}" for i in range(2000))
    chosen = selected_lines(hashed_lines(spark.createDataFrame([(1, text)], SCHEMA)))
    # windows of ten lines select about two lines in eleven
    assert 250 < chosen.count() < 500
    assert chosen.agg(F.max(F.size("prints"))).first()[0] == 2
