"""Near-duplicate groups: MinHash candidates, sequential Bayesian verification, then exact comparison.

A document's set holds its distinct runs of five words; two documents are linked when at least three quarters of their
united sets are shared.  The steps:

1. Every document gets a fingerprint of its set and a MinHash signature.  Documents with the same set form one node.
2. Nodes that agree in a whole band of their signatures meet in a bucket and are candidates.
3. Candidates compare their signatures batch by batch.  After each batch, the matches so far give a posterior for the
   similarity; a pair whose chance of reaching the threshold falls below ``MISS`` is given up.
4. Pairs that pass are compared exactly on their full sets, and connected components of the links are the groups.

A bucket may hold a very large group of copies, so its members are not all paired.  In the first turns they meet only
one of them, picked anew for every bucket, which joins nearly all of a group.  What shares a bucket and is still in
different groups is then compared in full: as pairs in small buckets, and block by block in large ones, where only the
links that join two groups leave the task.  So every pair that meets in a bucket is decided.

Words are separated by ASCII blanks, and A to Z count as a to z.  A text of fewer than five words is one run as a whole;
a null or blank text has an empty set and is linked with nothing.  Repeated rows count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORDS = 5
#: A link needs SHARED of 100 parts of the union.
SHARED = 75
BANDS, BAND_ROWS = 25, 4
HASHES = BANDS * BAND_ROWS
#: Signature values compared between two looks at the posterior, and the chance at which a pair is given up.
BATCH = 20
MISS = 1e-4
#: Turns in which the members of a bucket meet only one of them.
TURNS = 2
#: Up to this size, all members of a bucket that are still in different groups are paired; larger ones are compared in
#: blocks of so many members.
SMALL_BUCKET, BLOCK = 24, 2048
#: Largest number of keys that is sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
#: Numbers (ids, or pairs of signature values) that one partition takes before they are spread over more.
PARTITION_NUMBERS = 100_000

_random = np.random.default_rng(2024)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ORDER = _random.integers(1, 1 << 63, (WORDS + 1, WORDS), dtype=np.uint64) | np.uint64(1)
_FACTORS = (_random.integers(1, 1 << 32, HASHES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFTS = _random.integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)[:, None]
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word runs of the whole text."""
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    inside = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.multiply.accumulate(np.full(int((ends - starts).max()), _BASE))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)), axis=0) if starts[0] == 0 else None
    if place is None:
        lead = int(starts[0])
        data, inside, starts = data[lead:], inside[lead:], starts - lead
        place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    letters = _BYTES[data] * powers[np.minimum(place, len(powers) - 1)] * inside
    words = _mixed(np.add.reduceat(letters, starts))
    size = min(len(words), WORDS)
    runs = sum(words[i : len(words) - size + 1 + i] * _ORDER[size % WORDS, i] for i in range(size))
    return np.unique(_mixed(runs))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``HASHES`` hash functions over the set."""
    low, least = found.astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(low), 2048):
        values = (low[None, first : first + 2048] ^ _SHIFTS) * _FACTORS
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(least, values.min(axis=1), out=least)
    return least.view(np.int32)


def least_matches(compared: int) -> int:
    """Fewest matches among ``compared`` signature values at which the threshold is still likely enough.

    With every similarity equally likely beforehand, the posterior after m matches is Beta(m + 1, compared - m + 1);
    its tail above the threshold is a sum of binomial terms.
    """
    x = SHARED / 100
    tail = 0.0
    for matches in range(compared + 1):
        tail += comb(compared + 1, matches) * x**matches * (1 - x) ** (compared + 1 - matches)
        if tail >= MISS:
            return matches
    return compared


_DESCRIPTION = T.StructType([T.StructField(name, T.LongType()) for name in ("n_shingles", "high", "low")])
_DESCRIPTION = _DESCRIPTION.add("signature", T.ArrayType(T.IntegerType()))
_LOOKS = [(first, least_matches(first + BATCH)) for first in range(0, HASHES, BATCH)]


@F.arrow_udf(_DESCRIPTION)
def _described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        counts, highs, lows, signatures = [], [], [], []
        for text in texts:
            found = shingles(text.as_py())
            counts.append(len(found))
            highs.append(int(np.add.reduce(found).astype(np.int64)))
            lows.append(int(np.add.reduce(_mixed(found ^ _BASE)).astype(np.int64)))
            signatures.append(signature(found))
        flat = pa.array(np.concatenate(signatures) if signatures else [], pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(signatures) + 1) * HASHES, pa.int32()), flat)
        columns = [pa.array(x, pa.int64()) for x in (counts, highs, lows)]
        yield pa.StructArray.from_arrays([*columns, lists], ["n_shingles", "high", "low", "signature"])


def _likely(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures batch by batch, going on only with pairs that the posterior leaves a chance.

    Returns the indices of the pairs that pass and how many values match.
    """
    left, matches = np.arange(len(b)), np.zeros(len(b), np.int64)
    for first, least in _LOOKS:
        batch = slice(first, first + BATCH)
        matches = matches + ((a[left, batch] if len(a) == len(b) else a[:, batch]) == b[left, batch]).sum(axis=1)
        passed = matches >= least
        left, matches = left[passed], matches[passed]
    return left, matches


@F.arrow_udf(T.IntegerType())
def _matches(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of matching signature values of the pairs that pass, and 0 for the others."""
    found = np.zeros(len(left), np.int32)
    passed, matches = _likely(*(x.flatten().to_numpy().reshape(-1, HASHES) for x in (left, right)))
    found[passed] = matches
    return pa.array(found)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _full_set(texts: pa.Array) -> pa.Array:
    found = [shingles(text.as_py()).view(np.int64) for text in texts]
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found) if found else [], pa.int64()))


@F.arrow_udf(T.BooleanType())
def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    answers = []
    for a, b in zip(left, right):
        a, b = a.values.to_numpy(), b.values.to_numpy()
        both = len(np.intersect1d(a, b, assume_unique=True))
        answers.append(100 * both >= SHARED * (len(a) + len(b) - both))
    return pa.array(answers, pa.bool_())


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells documents apart by id and text together, as either may be null or repeat."""
    return F.xxhash64(doc_id, text)


def _sized(keys: DataFrame) -> DataFrame:
    """``keys`` marked for broadcast if they are few."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def packed(rows: DataFrame, n: int) -> DataFrame:
    """``rows``, which hold about ``n`` numbers, in as few partitions as they need; large tables stay as they are.

    A step that leaves few rows would otherwise go on in as many tasks and shuffle files as the whole corpus.
    """
    return rows.coalesce(1 + n // PARTITION_NUMBERS)


def _stored(rows: DataFrame, numbers: str = "1") -> DataFrame:
    """``rows`` as a checkpoint, packed; ``numbers`` tells how many each row holds."""
    written = rows.checkpoint()
    return packed(written, written.agg(F.sum(F.expr(numbers))).first()[0] or 0)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (node, other): the smallest node that can be reached.

    Alternates two steps until nothing changes: every node points its larger neighbours, then its smaller ones and
    itself, to the smallest node around.  Each step groups by node and keeps the number of links.
    """
    edges = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where("node <> other")
    edges = edges.distinct().checkpoint()
    state, n = None, edges.count()
    while True:
        ends = F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))
        both = packed(edges, n).select(F.inline(ends))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = packed(larger.where("node <> other"), n).distinct()
        smallest = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = packed(smaller.unionByName(smallest.withColumnRenamed("least", "other")).where("node <> other"), n).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, n = now, now[0]
    return edges.select("node", F.col("other").alias("component")).unionByName(
        edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    )


def _sets(wanted: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """``node, runs``: the full sets of the nodes in ``wanted``, from their texts."""
    keys = _stored(nodes.join(wanted, "node", "left_semi").select("node", "key"))
    texts = documents.select(document_key().alias("key"), "text").join(_sized(keys), "key")
    return _stored(texts.select("node", _full_set("text").alias("runs")).dropDuplicates(["node"]), "size(runs)")


def _confirmed(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, best_only: bool = False) -> DataFrame:
    """The ``pairs`` (node, other) that the posterior passes and whose full sets are similar enough.

    With ``best_only``, each node's full set is compared with that of its most similar partner alone; a later turn
    decides the others if they still matter.
    """
    signed = lambda name: nodes.select(F.col("node").alias(name), F.col("signature").alias(f"{name}_signature"))
    likely = _stored(pairs).join(signed("node"), "node").join(signed("other"), "other")
    likely = likely.select("node", "other", _matches("node_signature", "other_signature").alias("matches")).where("matches > 0")
    if best_only:
        likely = likely.groupBy("node").agg(F.max_by("other", F.struct("matches", "other")).alias("other"))
    likely = _stored(likely.select("node", "other"))
    sets = _sets(likely.select("node").unionByName(likely.select(F.col("other").alias("node"))).distinct(), nodes, documents)
    named = lambda name: sets.select(F.col("node").alias(name), F.col("runs").alias(f"{name}_runs"))
    return likely.join(named("node"), "node").join(named("other"), "other").where(_linked("node_runs", "other_runs")).select("node", "other")


def _joining_links(members: pd.DataFrame) -> pd.DataFrame:
    """Links (node, other) that join groups among the members of two blocks of a bucket, or of one with itself."""
    found: list[tuple[int, int]] = []
    signatures = np.stack(members.signature)
    bands = signatures.reshape(len(members), BANDS, BAND_ROWS)
    group, node, block = (members[c].to_numpy().copy() for c in ("component", "node", "block"))
    this_band, two_blocks = int(members.band_number.iloc[0]), members.one.iloc[0] != members.two.iloc[0]
    sizes = members.runs.map(len).to_numpy()
    runs, ends = np.concatenate(members.runs.to_list()).view(np.uint64), np.cumsum(sizes)  # sorted as unsigned
    for i in range(len(members) - 1):
        rest = i + 1 + np.flatnonzero((group[i + 1 :] != group[i]) & ((block[i + 1 :] != block[i]) | (not two_blocks)))
        rest = rest[~(bands[rest, :this_band] == bands[i, :this_band]).all(axis=2).any(axis=1)]  # met in another bucket
        rest = rest[_likely(signatures[i : i + 1], signatures[rest])[0]] if len(rest) else rest
        if not len(rest):
            continue
        own = runs[ends[i] - sizes[i] : ends[i]]
        owner = np.repeat(np.arange(len(rest)), sizes[rest])
        theirs = np.concatenate([runs[ends[j] - sizes[j] : ends[j]] for j in rest])
        both = np.bincount(owner, own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs, len(rest))
        for j in rest[100 * both >= SHARED * (sizes[i] + sizes[rest] - both)]:
            if group[i] != group[j]:
                found.append((int(node[i]), int(node[j])))
                group[group == group[j]] = group[i]
    return pd.DataFrame(found, columns=["node", "other"]).astype("int64")


def _in_large_buckets(apart: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links that join groups in buckets of any size; ``apart``: band, band_number, node, component, members."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = apart.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    paired = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"one": F.least("block", "with"), "two": F.greatest("block", "with")}).drop("with", "blocks", "members")
    sets = _sets(apart.select("node").distinct(), nodes, documents)
    whole = paired.join(nodes.select("node", "signature"), "node").join(sets, "node")
    return whole.groupBy("band", "one", "two").applyInPandas(_joining_links, "node long, other long")


def _apart(met: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Members of the buckets that still hold several groups, with their ``component`` and the number of ``members``."""
    if groups is None:
        return met.withColumn("component", F.col("node"))
    grouped = met.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("band")
    return _stored(grouped.join(split, "band", "left_semi"))


def _meetings(apart: DataFrame, turn: int) -> DataFrame:
    """Pairs (node, other) of each member of a bucket with one of them, picked by a hash of bucket and turn."""
    mask = F.xxhash64("band", F.lit(turn)).bitwiseAND(F.lit((1 << 62) - 1))
    picked = apart.groupBy("band").agg(F.min(F.col("node").bitwiseXOR(mask)).alias("least")).select("band", F.col("least").bitwiseXOR(mask).alias("other"))
    its = apart.select("band", F.col("node").alias("other"), F.col("component").alias("its_component"))
    pairs = apart.join(picked.join(its, ["band", "other"]), "band").where("component <> its_component")
    return pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """For every row of ``documents`` (doc_id, text): ``doc_id, key, row, n_shingles, component_id, first_row``.

    ``component_id`` is the smallest id of the document's group, and ``first_row`` is the row that stands for the group;
    ``row`` numbers the rows, and ``key`` is their :func:`document_key`.
    """
    described = documents.select("doc_id", document_key().alias("key"), _described("text").alias("d"))
    rows = described.select("doc_id", "key", F.monotonically_increasing_id().alias("row"), "d.*").checkpoint()
    set_of = ["n_shingles", "high", "low"]
    same = rows.where("n_shingles > 0").groupBy(set_of).agg(F.min("row").alias("row"))
    nodes = _stored(rows.join(same.select("row"), "row", "left_semi").withColumnRenamed("row", "node"), str(HASHES // 2))

    band = lambda i: F.xxhash64(F.lit(i), *(F.get("signature", F.lit(i * BAND_ROWS + j)) for j in range(BAND_ROWS)))
    banded = nodes.select("node", F.posexplode(F.array(*map(band, range(BANDS)))).alias("band_number", "band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    met = _stored(banded.join(shared, "band"))

    links, groups = None, None
    for turn in range(TURNS):
        found = _confirmed(_meetings(_apart(met, groups), turn), nodes, documents, best_only=True)
        links = _stored(found if links is None else links.unionByName(found))
        groups = components(links)
    apart = _apart(met, groups)
    small = apart.where(F.col("members") <= SMALL_BUCKET)
    others = small.select("band", F.col("node").alias("other"), F.col("component").alias("its_component"))
    pairs = small.join(others, "band").where("component > its_component").select("node", "other").distinct()
    last = _in_large_buckets(apart.where(F.col("members") > SMALL_BUCKET), nodes, documents)
    links = _stored(links.unionByName(_confirmed(pairs, nodes, documents)))
    groups = components(last.unionByName(links))

    sets = nodes.join(groups, "node", "left").select(*set_of, F.coalesce("component", "node").alias("component"))
    placed = rows.drop("signature").join(sets, set_of, "left").withColumn("component", F.coalesce("component", "row")).checkpoint()
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return placed.join(least, "component").select("doc_id", "key", "row", "n_shingles", "component_id", F.col("first.row").alias("first_row"))
