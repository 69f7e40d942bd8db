"""The corpus operators as queries over stored tables: one function per query, of (spark, data_dir).

Each runs over its whole table and returns ids, counts and digests in place of long texts. Vocabulary files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rategraph.llm.bpe import bpe_round_trip, read_ranks
from rategraph.llm.chunk_encoding import chunked_round_trip, read_tokenizer
from rategraph.llm.context_mixing import score_texts
from rategraph.llm.licenses import scan_licenses
from rategraph.llm.line_dedup import drop_repeated_lines
from rategraph.llm.nearest import scaled_vectors, top_k_inner_product
from rategraph.llm.packing import pack_documents
from rategraph.llm.passage_attention import learn_quality, score_quality
from rategraph.llm.prefix_trie import ordered_turns, prefix_trie, with_shared_openings
from rategraph.llm.quality_rules import apply_quality_rules
from rategraph.llm.secrets import KINDS, scan_secrets
from rategraph.llm.simhash import simhash_groups
from rategraph.llm.spelling import spelling_variants
from rategraph.llm.texts import fold
from rategraph.sources.tables import table_path

# documents score this or more to count as good
GOOD_SCORE = 0.3
# one embedding in so many is a query of the search
QUERY_STEP = 20
# conversations of so many consecutive ids share the opening of their first, which has fewer turns than the second
SAME_OPENING = 100
OPENING_TURNS = 6


def vocabulary(name: str, folder: str | None = None) -> dict[bytes, int]:
    """The ranks of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by attention over its passages: ``doc_id, held_out, score, predicted``.

    A fifth of the documents is held out: their labels are not learned from.
    """
    docs, held_out = _table(spark, data_dir, "documents"), fold(F.col("doc_id")) == 0
    model = learn_quality(docs, _table(spark, data_dir, "labels"), ~held_out)
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others: ``query_id, rank, vec_id, score``."""
    vectors = scaled_vectors(_table(spark, data_dir, "embeddings"))
    return top_k_inner_product(vectors, F.col("vec_id") % QUERY_STEP == 0)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdicts of every document, with an isolation forest calibrated on ``labels``."""
    found = apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash and the near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    return simhash_groups(_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and templates in every document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``, where the base is
    the fixed phrases and ``labels`` also has the templates' labels.
    """
    found = scan_licenses(_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"), joined(F.concat("phrases.label", "templates.label")).alias("labels"), "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of passages of 50 words or more, and the number of dropped lines."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    Spans are written as kind:start:end. The digest covers those of the fixed patterns; ``spans`` also has the
    random strings that the token test finds.
    """
    found = scan_secrets(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS[:3]]
    base = written(F.filter("spans", lambda x: x["kind"] != KINDS[3]))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 1024 tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document by byte-level BPE: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    found = bpe_round_trip(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a language model of four fifths of them.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.
    """
    held_out = fold(F.col("doc_id")) == 1
    found = score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with the more frequent word that each is a variant of: ``word, form, root, n, n_near, form_n``."""
    return spelling_variants(_table(spark, data_dir, "documents"))


def word_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document by a word BPE vocabulary: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = chunked_round_trip(_table(spark, data_dir, "documents"), definition)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def shared_openings_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations after every hundred of them has been given a shared opening.

    Zero to five first turns of a conversation, by the CRC-32 of its id, are replaced by those of the conversation
    with the last round id. Returns ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256``, one row per node.
    """
    opening = F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENING_TURNS
    source = F.col("conv_id") - F.pmod("conv_id", F.lit(SAME_OPENING))
    turns = ordered_turns(_table(spark, data_dir, "conversations"))
    return prefix_trie(with_shared_openings(turns, opening, source, OPENING_TURNS - 1))
