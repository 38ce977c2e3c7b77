"""The operators applied to a folder of tables with production settings.

Every function takes the session and the folder, reads whole tables and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import (
    conversation_trie,
    decontaminate,
    importance,
    lattice_lm,
    line_dedup,
    near_duplicates,
    quality_ledger,
    repeats,
    source_mix,
    super_minhash,
    token_prefixes,
    toxicity,
    url_rules,
)
from civicflow.llm.tables import stored
from civicflow.sources.tables import read_table

TOKEN_LIMIT = 512
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens per document, whether it exceeds 512 tokens, and where these end."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_prefixes.count_tokens(read_table(spark, sf_dir, "documents"), vocabulary, TOKEN_LIMIT)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the three-line passages that an earlier document or line has."""
    return line_dedup.drop_repeated_lines(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and failed rules per document, with the verdicts of the base and current policy."""
    ledger = quality_ledger.rule_ledger(read_table(spark, sf_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.passes(quality_ledger.POLICIES["base"])).alias("base_failed"),
        quality_ledger.passes(quality_ledger.POLICIES["v1"]).alias("kept"),
        "failures",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule and verdict for every page's address."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, url_rules.rules_frame(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    copies = source_mix.document_copies(docs, SOURCE_WEIGHTS, MIX_SHARE)
    return copies.select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity per document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scores = toxicity.score(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability per document, learned from six sevenths of them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = "crc32(cast(cast(doc_id AS string) AS binary)) % 7 = 2"
    return lattice_lm.score_documents(read_table(spark, sf_dir, "documents"), vocabulary, held_out=held_out)


def unrepeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words per document, how many lie in passages with an earlier copy, and a digest of the rest."""
    cut = repeats.drop_repeated_passages(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and its similarity."""
    return decontaminate.find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingles per document, and the component of near duplicates that it belongs to."""
    return super_minhash.duplicate_components(read_table(spark, sf_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn for their likeness to the benchmark's texts."""
    return importance.draw(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), 25)


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, what sharing it saves, and a digest of those that end there."""
    sequences = stored(conversation_trie.turn_sequences(turns, conversations), "conversations")
    ends = conversation_trie.end_digests(sequences)
    nodes = conversation_trie.prefix_nodes(sequences).join(ends, "node", "left")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
