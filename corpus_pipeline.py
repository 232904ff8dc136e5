"""From raw documents to token ids: the stages that turn a text corpus into training data.

Each stage works on all documents that the one before it kept, and its result is written as Parquet before the next one
reads it, so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, language_id, near_duplicates, secret_scan
from tillroll.session import ensure_checkpoint_dir, work_folder
from tillroll.sources.tables import read_table

#: A document below this probability is in no language that the corpus is made of.
LEAST_LANGUAGE_PROBABILITY = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters and those that the language model can't place; set missing ``lang``.

    If no document has a language to learn from, all texts with letters stay.
    """
    passages = language_id.labelled_passages(docs)
    if not passages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    tagger = language_id.train(passages)
    found = docs.withColumn("__found", language_id.language_column(spark, F.col("text"), tagger))
    known = found.where((F.col("__found.lang") != language_id.UNDETERMINED) & (F.col("__found.score") >= LEAST_LANGUAGE_PROBABILITY))
    return known.withColumn("lang", F.coalesce("lang", "__found.lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, repeated rows included."""
    ensure_checkpoint_dir(spark)
    groups = near_duplicates.near_duplicates(docs)
    kept = groups.where("row = first_row").select(F.col("key").alias("__key"))
    keyed = docs.withColumn("__key", near_duplicates.document_key())
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    ensure_checkpoint_dir(spark)
    leaks = decontamination.overlaps(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("key").alias("__key")).distinct()
    return docs.withColumn("__key", near_duplicates.document_key()).join(leaks, "__key", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; no document is dropped."""
    ensure_checkpoint_dir(spark)
    found = secret_scan.findings(docs).checkpoint()
    secrets = secret_scan.judge(found, secret_scan.rule_labels(found)).where("secret_probability >= 0.5")
    redacted = secret_scan.redact(docs, secrets)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.encode_column(spark, F.col("text"), ranks).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
