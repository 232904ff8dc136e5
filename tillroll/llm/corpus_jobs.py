"""One job per corpus operator: read the whole table, apply the operator, return a row for each document or match.

Every job takes the session and the folder that holds the tables.  Vocabulary files come from ``tokenizer_dir``,
which defaults to the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe, decontamination, hard_negatives, hilbert_shards, language_id, near_duplicates, quality, repeats, repetition, secret_scan,
    token_alignment, token_counts, top_k,
)
from tillroll.session import ensure_checkpoint_dir, work_folder
from tillroll.sources.tables import read_table


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024
) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    tokenizer = token_counts.read_tokenizer(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    text = F.coalesce("text", F.lit(""))
    return (
        read_table(spark, tables_dir, "documents")
        .select(
            "doc_id",
            F.octet_length(text).cast("long").alias("n_bytes"),
            token_counts.count_column(spark, F.col("text"), tokenizer).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_rank_file(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    documents = read_table(spark, tables_dir, "documents")
    encoded = documents.select("doc_id", byte_bpe.encode_column(spark, F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode_column(spark, F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document: 0 toxic, 1 of low quality, 2 good; those that are more likely good than not are kept."""
    documents = read_table(spark, tables_dir, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    model = quality.fit_on_ratings(documents, read_table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade")), n_grades=3)
    graded = documents.select("doc_id", "text", quality.grade_column(spark, F.col("text"), model, wanted=2).alias("grade"))
    kept = (F.col("grade.tail_probability") >= 0.5) & (F.length(F.coalesce("text", F.lit(""))) > 0)
    return graded.select("doc_id", "grade.expected_grade", "grade.tail_probability", kept.alias("kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones; the others are marked ``held_out``."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    tagger = language_id.train(language_id.labelled_passages(documents.where(~held_out)))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language_column(spark, F.col("text"), tagger).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Place every document in one of ``shards`` runs of equal length along a curve through its metadata."""
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    for name in ("lang", "source"):
        documents = hilbert_shards.with_text_rank(documents, name, f"{name}_rank")
    dimensions = {name: F.col(name) for name in ("doc_id", "size", "lang_rank", "source_rank")}
    ordered = hilbert_shards.order_rows(documents.checkpoint(), dimensions).checkpoint()
    return hilbert_shards.cut_runs(ordered, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product for every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", top_k.whole_components(F.col("embedding"), 256).alias("vector"))
    return top_k.search(vectors, vectors.where(F.col("vec_id") % 50 == 0), k)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document; the one with the smallest id is kept."""
    ensure_checkpoint_dir(spark)
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats a passage of a benchmark item, with the item and the best matching run of words."""
    ensure_checkpoint_dir(spark)
    found = decontamination.overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "equal_words", "first_word")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible credential in a document with the probability that it is one; values are shown by digest only."""
    ensure_checkpoint_dir(spark)
    found = secret_scan.findings(read_table(spark, tables_dir, "documents")).checkpoint()
    judged = secret_scan.judge(found, secret_scan.rule_labels(found))
    return judged.select(
        "doc_id", "place", "name", F.col("length").cast("int").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        "secret_probability", (F.col("secret_probability") >= 0.5).alias("is_secret"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and runs removed from every document as repeated passages, and a digest of what remains."""
    ensure_checkpoint_dir(spark)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return repeats.without_repeats(documents).select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, symbols and repetitions of every document; short and repetitive ones are not kept.

    ``base_failed`` marks documents under ten words and those with over a fifth of their words in repeated runs.
    """
    documents = read_table(spark, tables_dir, "documents")
    found = documents.select("doc_id", repetition.repetition_column(F.col("text")).alias("r")).select("doc_id", "r.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"), "in_runs", "in_lines")


def mined_negatives(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every vector whose id is divisible by 100: its best rows of the same label, and for each of these the rows of
    other labels that come closest to it from below.

    Every seventh row gets the next of the ten labels first, so that the table holds some mislabelled rows to be found.
    """
    ensure_checkpoint_dir(spark)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", label.alias("label"), hard_negatives.whole_vector(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0, k)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece BPE line up in every document, and how common its links are."""
    with open(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as pieces:
        files = token_counts.read_tokenizer(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)), pieces.read()
    aligned = read_table(spark, tables_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", token_alignment.alignment_column(spark, F.col("text"), *files).alias("found"))
    digest = F.when(F.col("found.n_a") > 0, F.sha2("found.groups", 256)).otherwise("")
    folder = work_folder(spark, "token-alignment")
    aligned.select("row", "doc_id", "found.n_a", "found.n_b", "found.links", digest.alias("groups_sha256")).write.parquet(f"{folder}/aligned")
    stored = spark.read.parquet(f"{folder}/aligned")
    token_alignment.link_counts(stored.select(F.explode("links").alias("link"))).write.parquet(f"{folder}/links")
    rated = token_alignment.rated_links(stored, spark.read.parquet(f"{folder}/links"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    # A link is where both tokenizers cut, which is also the end of a group.
    n_links = F.size("links").cast("long")
    known = stored.select("row", "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "groups_sha256")
    return known.join(rated, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", number("n_best"), number("count_sum"), "groups_sha256")
