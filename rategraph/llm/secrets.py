"""Secrets in texts: credential patterns, and random strings that a tokenizer finds expensive.

A BPE vocabulary has long tokens for what people write, so words take few tokens. Random strings fall
apart into short ones. A run of letters and digits with few characters per token is therefore reported,
unless it is a digest of a known length or a UUID, which are random but no secrets. The parts between
separators are tested as well as the whole run, so that the words of a path do not hide a key in it.
"""

from __future__ import annotations

import re

import tiktoken
from pyspark.sql import DataFrame

from rategraph.llm.bpe import SPLIT_PATTERN
from rategraph.llm.texts import map_texts, rewrite_texts

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6
# what the token test looks at: long runs with a letter
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
SEPARATORS = re.compile(r"[+/_=-]+")
MIN_RANDOM = 16
# hex digests of 128 to 512 bits (MD5, SHA-1, the SHA-2 family) and UUIDs
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
MAX_CHARS_PER_TOKEN = 2.0
# runs without a digit may be rare words or names, so their limit is this share of the other, by whether they mix cases
MIXED_CASE_SHARE, ONE_CASE_SHARE = 0.9, 0.8
DIGIT = re.compile(r"[0-9]")
ONE_CASE = re.compile(r"[A-Za-z]?(?:[a-z+/_=-]*|[A-Z+/_=-]*)")
# random base64 has a separator in 32 characters; spelled-out or hyphenated words have more than one in so many
SEPARATOR_GAP = 8
KINDS = ("assign", "access", "hex", "random")
MASK = "[secret]"


def looks_random(run: str, encoding: tiktoken.Encoding, max_ratio: float) -> bool:
    """Whether a run is long, no digest or UUID, and has few characters per token.

    The limit is ``max_ratio``, or a share of it if the run has no digit.
    """
    if len(run) < MIN_RANDOM or run.isdecimal() or DIGEST.fullmatch(run) or UUID.fullmatch(run):
        return False
    if not DIGIT.search(run):
        if len(SEPARATORS.findall(run)) * SEPARATOR_GAP > len(run):
            return False
        max_ratio *= ONE_CASE_SHARE if ONE_CASE.fullmatch(run) else MIXED_CASE_SHARE
    return len(run) < max_ratio * len(encoding.encode_ordinary(run))


def find_secrets(text: str, encoding: tiktoken.Encoding, max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, str, int]]:
    """The spans (start, kind, end) of a text in code points, by start and then in the order of ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        run = m[0].strip("=-_/+")
        parts = SEPARATORS.split(run)
        if any(looks_random(part, encoding, max_ratio) for part in ([run, *parts] if len(parts) > 1 else parts)):
            spans.append((m.start(), 3, m.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def make_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def scan_secrets(docs: DataFrame, ranks: dict[bytes, int], max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """The secrets of every text: ``doc_id, spans``, an array of ``kind, start, end``, one row per row.

    A null or empty text has no spans. Positions count code points from 0; ends are exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    def prepare():
        encoding = make_encoding(shared.value)

        def compute(ids: list, texts: list[str]) -> dict:
            found = [find_secrets(text, encoding, max_ratio) for text in texts]
            return {"spans": [[{"kind": kind, "start": a, "end": b} for a, kind, b in spans] for spans in found]}

        return compute

    return map_texts(docs, prepare, "spans array<struct<kind: string, start: long, end: long>>")


def mask_spans(text: str, spans: list[tuple[int, str, int]], mask: str = MASK) -> str:
    """The text with every stretch that spans cover replaced by the mask."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, ranks: dict[bytes, int], max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all rows and the other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        encoding = make_encoding(shared.value)
        return lambda texts: [mask_spans(text, find_secrets(text, encoding, max_ratio)) for text in texts]

    return rewrite_texts(docs, prepare)
