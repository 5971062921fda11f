"""From raw documents to training tokens, in five stages.

Every stage is written as Parquet and read again by the next, so a stage that
fails can be repeated from the one before it.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandflow.llm.bpe import encode_texts
from brandflow.llm.near_dedup import near_duplicate_groups
from brandflow.llm.quality_classifier import classify_quality
from brandflow.llm.queries import RANK_FILE
from brandflow.llm.source_mix import WORD, mix_sources
from brandflow.llm.substring_dedup import remove_repeated_passages
from brandflow.session import run_dir
from brandflow.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _in_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python 1,000 rows at a time: with Spark's 10,000, the copies of a
    batch on both sides take several hundred MB of each executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    _in_small_batches(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = classify_quality(docs, labels, carry=tuple(COLUMNS[1:]))
    return scored.where("predicted = 1").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and those without an id.

    Different texts under one id are one document and stay together; of equal rows one stays.
    """
    _in_small_batches(spark)
    kept = near_duplicate_groups(docs).where("kept and doc_id is not null").select("doc_id")
    docs = docs.select(COLUMNS)
    return docs.join(kept, "doc_id", "left_semi").distinct().unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that stood earlier in the corpus; all else stays as it was written."""
    _in_small_batches(spark)
    cleaned = remove_repeated_passages(docs, carry=["lang", "source"]).withColumn("text", F.col("cut_text"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that the sources meet their target weights.

    A document is returned once for each time that the mix takes it; where it
    takes only the beginning, the text ends there.  Documents without an id are
    returned once.
    """
    # Different texts may share an id; each finds the words taken of a text of its size.
    mixed = mix_sources(docs).where("doc_id is not null").groupBy("doc_id", "size").agg(F.max("taken").alias("taken"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.withColumn("size", size).join(mixed, ["doc_id", "size"], "left")
    times = F.coalesce(F.ceil(F.try_divide("taken", "size")), F.when(F.col("doc_id").isNull(), 1).otherwise(0)).cast("int")
    rows = rows.withColumn("left", F.explode(F.expr("sequence(0, 1)"))).where(F.col("left") < times)
    words = (F.col("taken") - F.col("left") * F.col("size")).cast("int")
    spaced_words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    beginning = F.array_join(F.slice(spaced_words, F.lit(1), words), "")
    rows = rows.withColumn("text", F.when(words < F.col("size"), beginning).otherwise(F.col("text")))
    return rows.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    _in_small_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_texts(docs, ranks, carry=("doc_id", "source", "text"))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "source", F.size("tokens").alias("n_tokens"), "tokens", same.alias("decodes"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one made."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
