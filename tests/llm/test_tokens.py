"""Token counts and BPE ids against the public tokenizer libraries, on small odd texts."""

import os

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import byte_bpe, token_counts

TEXTS = [
    None, "", " ", "\n\n  \t x", "don't WE'll 'tis ''s", "naïve café – 東京タワー 🙂🙂‍↔️", "a" * 3000, " " * 500 + "end", "1234567890123 4,5",
    "before<|endoftext|>after <|endoftext|>", "thtionering oneth thntwh!!!###", "\x00\x01​  x\x85y", "aaabababab\r\n\r\n b", "İıſ ǅ ٣٤ ½",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:2], "doc_id long, text string, n_tokens string")


def test_counts_equal_the_tokenizer_library(spark, texts, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counted = texts.select("text", token_counts.count_column(spark, F.col("text"), token_counts.read_tokenizer(path)).alias("n"))
    for row in counted.collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts, folder):
    content = byte_bpe.read_rank_file(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encoder = byte_bpe.encoder_of(content)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    encoded = texts.select("text", byte_bpe.encode_column(spark, F.col("text"), content).alias("ids"))
    decoded = encoded.withColumn("back", byte_bpe.decode_column(spark, F.col("ids"), content))
    for row in decoded.collect():
        assert row.ids == library.encode_ordinary(row.text or ""), row.text
        assert bytes(row.back).decode("utf-8") == (row.text or "")


def test_backtracking_gives_the_merges(folder):
    encoder = byte_bpe.encoder_of(byte_bpe.read_rank_file(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    import random

    chance = random.Random(5)
    for _ in range(3000):
        piece = bytes(chance.choice(b"abeinorst \xc3\xa9\xff") for _ in range(chance.randint(1, 24)))
        expected = [encoder.ranks[piece]] if piece in encoder.ranks else encoder.merge(piece)
        assert encoder.encode_piece(piece) == expected, piece


def test_empty_table(spark, texts, folder):
    content = byte_bpe.read_rank_file(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    assert texts.limit(0).select(byte_bpe.encode_column(spark, F.col("text"), content)).count() == 0
