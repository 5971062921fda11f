"""Named queries over a folder of tables: text preparation for model training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandflow.llm.bpe import encode_texts
from brandflow.llm.near_dedup import near_duplicate_groups
from brandflow.llm.quality_classifier import classify_quality
from brandflow.llm.rule_lists import judge_by_rules
from brandflow.llm.sharding import shard_by_size
from brandflow.llm.simhash import simhash_groups
from brandflow.llm.source_mix import mix_sources
from brandflow.llm.substring_dedup import remove_repeated_passages
from brandflow.llm.suffix_dedup import remove_earlier_strings
from brandflow.llm.token_alignment import align_tokens, score_links
from brandflow.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, linked at 85 % of their shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 20-word passages that stood earlier in the corpus."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A learnt quality score for every document."""
    return classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier one has."""
    cleaned = remove_earlier_strings(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_texts(_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged by base rules and a learnt decision list."""
    judged = judge_by_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rule", "kept"
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot among 24 shards of nearly equal bytes."""
    placed = shard_by_size(_table(spark, folder, "documents"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mix_sources(_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' ids match in every document, and how usual its matches are in the corpus."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES]
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(_table(spark, folder, "documents"), *paths).withColumn("groups_sha256", groups).drop("groups")
    return score_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit SimHash fingerprints differ in four bits or fewer."""
    groups = simhash_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
