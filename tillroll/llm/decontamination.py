"""Benchmark decontamination by spaced seeds: finds test passages in documents even where words were replaced.

A seed hashes some words of a run and ignores the others.  The two ``MASKS`` are chosen so that of any thirteen words in
a row, with any two of them replaced, at least one seed stays whole.  Seeds of documents and test items are joined, and
around every hit the two texts are compared word by word; a run of ``WINDOW`` words counts as an overlap when at most
``REPLACED`` of them differ.

Test seeds go to the executors in blocks of at most ``BLOCK_SEEDS``, so that documents are never shuffled, however
often a passage occurs in them.  Words are runs of letters and digits in lower case; in scripts without blanks every
character is a word.

Null and empty texts overlap with nothing.  Items of fewer words than a run must match in proportion: those of seven
words or more with one word replaced at most, shorter ones exactly.  They have masks of their own, which documents are
searched with only if the benchmark has items of that length.  An item of one word is found wherever that word stands.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.near_duplicates import document_key

WINDOW, REPLACED = 13, 2
#: Places of the words that a seed hashes, counted from its start.
MASKS = ((0, 1, 2, 5, 7, 8), (0, 1, 3, 5, 6, 9))
BLOCK_SEEDS = 500_000
#: Characters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

_BEFORE = WINDOW - 1 - min(mask[-1] for mask in MASKS)  # a run may start this many words before a seed in it


def short_masks(words: int) -> list[tuple[int, tuple[int, ...]]]:
    """Masks for an item of fewer words than a run, each with the place in the item where it starts.

    Where one word may be replaced, each mask leaves out another third of the item, so one of them stays whole.
    """
    if words * (WINDOW - REPLACED) > (words - 1) * WINDOW:
        return [(0, tuple(range(words)))]
    thirds = [range(words * i // 3, words * (i + 1) // 3) for i in range(3)]
    kept = [[i for i in range(words) if i not in third] for third in thirds]
    return [(places[0], tuple(i - places[0] for i in places)) for places in kept]


def _word_hashes(text: str) -> Column:
    """A hash for every word, after ``_BEFORE`` empty places, so that a run may be cut out around any word."""
    spaced = F.trim(F.regexp_replace(F.lower(text), f"({UNSPACED})", " $1 "))
    words = F.transform(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda word: F.xxhash64(word))
    return F.concat(F.array_repeat(F.lit(None).cast("long"), _BEFORE), words)


def _places() -> Column:
    return F.explode(F.sequence(F.lit(0), F.size("hashes") - _BEFORE - 1))


def _around() -> Column:
    """The words from the earliest start to the latest end of a run with a seed at ``place``."""
    return F.slice("hashes", F.col("place") + 1, _BEFORE + WINDOW)


def _seeds(masks: list[tuple[int, ...]]) -> Column:
    """The seeds that start at ``place``, one for each mask."""
    word = lambda i: F.get("hashes", F.col("place") + _BEFORE + i)
    return F.array(*(F.xxhash64(F.lit(i), *map(word, mask)) for i, mask in enumerate(masks)))


def benchmark_seeds(benchmark: DataFrame) -> tuple[DataFrame, list[tuple[int, ...]]]:
    """``seed, item_id, words, around`` and the masks that the seeds were made with.

    ``around`` holds the item's words from the earliest start of a run to its latest end.
    """
    trimmed = F.regexp_replace("text", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    items = benchmark.select("item_id", trimmed.alias("text")).where("text <> ''").select("item_id", _word_hashes("text").alias("hashes"))
    counted = items.withColumn("words", F.size("hashes") - _BEFORE)
    short = {row["words"]: short_masks(row["words"]) for row in counted.where(F.col("words") < WINDOW).select("words").distinct().collect()}
    masks = [*MASKS, *sorted({mask for of_length in short.values() for _, mask in of_length} - set(MASKS))]
    places = counted.select("item_id", "hashes", "words", _places().alias("place"))
    seeds = places.select("item_id", "words", "place", _around().alias("around"), F.posexplode(_seeds(masks)).alias("mask", "seed"))
    length = F.element_at(F.array(*(F.lit(mask[-1] + 1) for mask in MASKS)), F.least(F.col("mask") + 1, F.lit(len(MASKS))))
    wanted = (F.col("mask") < len(MASKS)) & (F.col("place") + length <= F.col("words"))
    for words, of_length in short.items():
        for start, mask in of_length:
            wanted |= (F.col("words") == words) & (F.col("place") == start) & (F.col("mask") == masks.index(mask))
    return seeds.where(wanted).select("seed", "item_id", "words", "around").distinct(), masks


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key, doc_id, item_id, equal_words, first_word``: the best run of each document and item that overlap.

    ``key`` is the :func:`document_key`, and ``first_word`` tells where in the document the first overlap is.
    """
    seeds, masks = benchmark_seeds(benchmark)
    seeds = seeds.checkpoint()
    blocks = -(-seeds.count() // BLOCK_SEEDS) or 1
    texts = documents.where("text is not null").select("doc_id", document_key().alias("key"), _word_hashes("text").alias("hashes"))
    seeded = texts.select("*", _places().alias("place")).select("*", F.explode(_seeds(masks)).alias("seed"))

    equal = F.zip_with("near", "around", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    run = lambda start: F.aggregate(F.slice("equal", start, WINDOW), F.lit(0), lambda total, one: total + one)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.lit(_BEFORE + 1)), run))
    found = []
    for block in range(blocks):
        part = seeds.where(F.pmod("seed", F.lit(blocks)) == block)
        # The number of the hit keeps the comparison out of the join, which is compiled and sees every word.
        hits = seeded.join(F.broadcast(part), "seed").select(
            "key", "doc_id", "item_id", "words", "place", _around().alias("near"), "around", F.monotonically_increasing_id().alias("hit")
        )
        judged = hits.withColumn("equal", equal).withColumn("equal_words", best)
        found.append(judged.where((F.col("hit") >= 0) & (F.col("equal_words") * WINDOW >= F.least(F.col("words"), F.lit(WINDOW)) * (WINDOW - REPLACED))))
    runs = reduce(DataFrame.unionByName, found)
    return runs.groupBy("key", "doc_id", "item_id").agg(F.max("equal_words").alias("equal_words"), F.min("place").alias("first_word"))
