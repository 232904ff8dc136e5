"""Repetition, hard negatives and token alignment against brute force, on texts and vectors made up for these tests."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import hard_negatives, portions, repetition, token_alignment

WORD = r"[^\x20\x09-\x0D]+"


def _texts() -> list[str | None]:
    chance = random.Random(3)
    said = lambda n: " ".join(chance.choice(["a", "b", "ça", "#tag", "x|y"]) for _ in range(n))
    lines = "\n".join(["one line that comes back", " one line that comes back", "", " ", "one line that comes back", "", "else"])
    return [None, "", " \n\t\n", "word", lines, "é" * 3000, "a b c d e " * 400, *(said(n) for n in (4, 5, 9, 30, 60, 300)), "x\x85y z \x0b\x1c end"]


def test_repetition_equals_brute_force(spark):
    rows = [(i, text, "x") for i, text in enumerate(_texts())]
    table = spark.createDataFrame(rows + rows[4:6], "doc_id long, text string, n_words string").repartition(2)
    found = table.select("text", repetition.repetition_column(F.col("text")).alias("r")).select("text", "r.*").collect()
    assert len(found) == len(rows) + 2
    for row in found:
        text = row.text or ""
        words = re.findall(WORD, text)
        runs = lambda size: [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        often, seen, repeated = Counter(runs(5)), set(), 0
        for line in text.split("\n"):
            repeated += bool(re.search(WORD, line)) and line in seen
            seen.add(line)
        inside = {i + k for i, run in enumerate(runs(5)) if often[run] > 1 for k in range(5)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts, text[:50]
        repetitive = False
        for size, most in repetition.MOST_IN_RUNS.items():
            first = {run: i for i, run in reversed(list(enumerate(runs(size))))}
            again = {i + k for i, run in enumerate(runs(size)) if first[run] < i for k in range(size)}
            repetitive |= sum(len(words[i]) for i in again) > most * max(counts[1], 1)
        assert row.repetitive == (repetitive or row.in_lines > repetition.MOST_IN_LINES), text[:50]
    assert table.limit(0).select(repetition.repetition_column(F.col("text"))).count() == 0


def test_long_texts_come_in_portions():
    batches = [pa.array(["a" * 5, None, "b" * 50, "", "c" * 6, "d" * 4]), pa.array([], pa.string())]
    assert [part.to_pylist() for part in portions.portions(iter(batches), 10)] == [["a" * 5, None], ["b" * 50], ["", "c" * 6, "d" * 4]]


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 65), (40, 64, 51), (3, 90, 200)])
def test_recursive_product_is_exact(shape):
    chance = np.random.default_rng(1)
    rows, inner, columns = shape
    a, b = chance.integers(-(1 << 40), 1 << 40, (rows, inner)), chance.integers(-(1 << 15), 1 << 15, (inner, columns))
    assert (hard_negatives.product(a, b) == a @ b).all()


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 10)
    monkeypatch.setattr(hard_negatives, "TILE", (4, 30))
    chance = random.Random(5)
    vectors = [[chance.uniform(-1, 1) for _ in range(20)] for _ in range(40)]  # many rows share one, so scores tie
    rows = [(i, chance.randrange(3), chance.choice(vectors)) for i in range(500)]
    rows += [(600, None, vectors[0]), (610, 1, None), (620, 1, [float("nan")] * 20), (630, 1, [None] * 20), (None, 1, vectors[1]), (640, 2, []), rows[10]]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("x"))
    known = table.withColumn("vector", hard_negatives.whole_vector(F.col("embedding"), 256))
    found = hard_negatives.mine(known, F.col("vec_id") % 10 == 0)

    whole = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows[:500]}
    expected = []
    for anchor in range(0, 500, 10):
        label, vector = whole[anchor]
        scores = sorted((-int(vector @ v), i, other) for i, (other, v) in whole.items() if i != anchor)
        for positive, i, _ in itertools.islice((s for s in scores if s[2] == label), 5):
            window = (s for s in scores if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive)
            expected += [(anchor, i, rank, j, -positive, -s) for rank, (s, j, _) in enumerate(itertools.islice(window, 5), 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert hard_negatives.mine(known.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_alignment_equals_brute_force(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level, pieces = open(f"{folder}/byte_bpe_50k.json", encoding="utf-8").read(), open(f"{folder}/piece_bpe_32k.model", "rb").read()
    texts = [*_texts(), "plain <|endoftext|> and <s> </s> <unk>", "東京 naïve\r\n\x00 🙂", "a ▁ b", " two  spaces ", "The quick brown fox, 12345."]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(4, texts[4])], "row_id long, text string")
    aligned = table.select("row_id", F.monotonically_increasing_id().alias("row"), token_alignment.alignment_column(spark, F.col("text"), byte_level, pieces).alias("r"))
    aligned.select("row", "row_id", "r.*").write.parquet(f"{tmp_path}/aligned")
    stored = spark.read.parquet(f"{tmp_path}/aligned")
    counts = token_alignment.link_counts(stored.select(F.explode("links").alias("link")))
    rated = {r["row"]: (r.n_best, r.count_sum) for r in token_alignment.rated_links(stored, counts).collect()}

    first, second = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
    first.encode_special_tokens = True
    shown = {c: b for c, b in token_alignment.byte_level_alphabet().items()}

    def brute(text):
        if not text:
            return [], []
        a = [(i, bytes(shown[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
        b = [(i, piece(second.id_to_piece(i))) for i in second.encode(text)]
        if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            return [], []
        ends = [list(itertools.accumulate(len(x) for _, x in side)) for side in (a, b)]
        common, groups, links = sorted(set(ends[0]) & set(ends[1])), [], []
        for low, high in zip([0, *common], common):
            groups.append(tuple([i for (i, _), end in zip(side, e) if low < end <= high] for side, e in zip((a, b), ends)))
            links.append((groups[-1][0][-1], groups[-1][1][-1]))
        return groups, links

    rows = stored.collect()
    expected = {r["row"]: brute(texts[r.row_id]) for r in rows}
    count = Counter(link for _, links in expected.values() for link in links)
    for row in rows:
        groups, links = expected[row["row"]]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert [(link >> 32, link % (1 << 32)) for link in row.links] == links
        assert (row.n_a, row.n_b) == tuple(sum(len(group[side]) for group in groups) for side in (0, 1))
        best = sum(count[a, b] == max(n for (_, other), n in count.items() if other == b) for a, b in links)
        assert rated.get(row["row"], (0, 0)) == (best, sum(count[x] for x in links))
    assert not expected[next(r["row"] for r in rows if r.row_id == len(_texts()) + 2)][0]
