"""Removal of passages that occur more than once, byte for byte, anywhere in a corpus.

A byte goes if a string of ``SPAN`` bytes that covers it also starts somewhere else, in the same text or another.  Texts
are taken as UTF-8; null counts as empty; strings never run from one text into the next.

Comparing all strings of a large corpus in one suffix array is out of reach, so the work is narrowed in three steps that
lose no repeat:

1. Each start of a string is tied to an anchor: the smallest hash among the next ``REACH`` places.  Equal strings have
   equal anchors, and the ``SPAN - REACH`` bytes after the anchor lie inside every string tied to it.  Anchors whose
   bytes occur once are done with.  Where all bytes that belong to an anchor occur again, all of its strings repeat.
2. What is left are the edges of repeated passages.  There, the strings that start within ``STEP`` neighbouring places
   are compared as a group: the bytes they have in common become one symbol between the few that differ.
3. The symbols of many groups are sorted in one suffix array; equal strings are neighbours in it.

The suffix array is built in linear time by grouping suffixes by their longest Lyndon prefix, see :func:`suffix_array`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.near_duplicates import BROADCAST_KEYS

SPAN, REACH, STEP = 400, 96, 8
#: Starts looked at together; longer texts are worked through in parts.
PART = 1 << 18
#: Groups of neighbouring starts that share one suffix array.
PIECES_AT_ONCE = 4096

_values = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.multiply.accumulate(np.full(PART + 2 * SPAN, _BASE, np.uint64))
_inverses = np.multiply.accumulate(np.full(PART + 2 * SPAN, pow(_BASE, -1, 1 << 64), np.uint64))
_MISSING, _DIGITS = 256, 257


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order; ``text`` ends with a symbol that is smaller than all others.

    First, suffixes are grouped by their longest Lyndon prefix.  Groups start out as suffixes with the same first
    symbol and are visited in descending order.  Each member points to the nearest earlier suffix in a smaller group;
    the suffixes pointed to are moved up within their group, those with more pointers further.  Then the order inside
    the groups follows from one ascending scan: whatever precedes the next suffix takes the next place of its group, and
    so does all that its pointers lead to.
    """
    symbols = np.asarray(text)
    first = np.argsort(symbols, kind="stable")
    edges = np.flatnonzero(np.diff(symbols[first], prepend=-1))
    sizes = np.diff(edges, append=len(text))
    order = first.tolist()
    place = np.argsort(first, kind="stable").tolist()
    group = np.repeat(edges, sizes)[place].tolist()
    size = dict(zip(edges.tolist(), sizes.tolist()))
    smaller = [-1] * len(text)

    top = len(text)
    while top:
        start = group[order[top - 1]]
        pointers: dict[int, int] = defaultdict(int)
        for suffix in sorted(order[start:top]):
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointers[before] += 1
        risers: dict[tuple[int, int], list[int]] = defaultdict(list)
        for suffix, count in pointers.items():
            risers[-count, group[suffix]].append(suffix)
        for (_, old), members in sorted(risers.items()) if len(risers) > 1 else risers.items():
            new = old + size[old] - len(members)
            if new == old:
                continue
            size[old] -= len(members)
            size[new] = len(members)
            for target, suffix in enumerate(members, new):
                other, here = order[target], place[suffix]
                order[here], place[other] = other, here
                order[target], place[suffix] = suffix, target
            for suffix in members:
                group[suffix] = new
        top = start

    ordered = [-1] * len(text)
    ordered[0] = len(text) - 1
    free = {start: start for start in size}
    free[0] = 1
    placed = bytearray(len(text))
    placed[-1] = 1
    for i in range(len(text)):
        suffix = ordered[i] - 1
        while suffix >= 0 and not placed[suffix]:
            at = free[group[suffix]]
            free[group[suffix]] = at + 1
            ordered[at] = suffix
            placed[suffix] = 1
            suffix = smaller[suffix]
    return ordered


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any range of ``data`` follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_values[data] * _powers[: len(data)])])


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _mixed((sums[ends] - sums[starts]) * _inverses[starts])


def _least_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` values in a row."""
    padded = np.concatenate([values, np.full(-len(values) % reach, np.iinfo(values.dtype).max)]).reshape(-1, reach)
    up_to = np.minimum.accumulate(padded, axis=1).ravel()
    onward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[: len(values) - reach + 1], up_to[reach - 1 : len(values)])


def anchors(text: bytes) -> np.ndarray:
    """One column for each anchor: hash of the bytes after it, hash of all its bytes, first start, starts, place.

    The last is how far the anchor lies behind the first start tied to it.
    """
    found = [np.zeros((5, 0), np.int64)]
    whole = np.frombuffer(text, np.uint8)
    for begin in range(0, len(whole) - SPAN + 1, PART):
        data = whole[begin : begin + PART + SPAN - 1]
        sums, starts = _sums(data), len(data) - SPAN + 1
        eights = np.arange(starts + REACH - 1)
        marks = _hashes(sums, eights, eights + 8) >> np.uint64(20) << np.uint64(20)
        tied = (_least_ahead(marks | eights.astype(np.uint64), REACH) & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(tied, prepend=-1))
        last, anchor = np.append(first[1:], starts) - 1, tied[first]
        inside = _hashes(sums, anchor, anchor + SPAN - REACH)
        around = _mixed(_hashes(sums, first, last + SPAN) + ((last - first) * 2 * REACH + anchor - first).astype(np.uint64))
        found.append(np.stack([inside.view(np.int64), around.view(np.int64), first + begin, last - first + 1, anchor - first]))
    return np.concatenate(found, axis=1)


def pieces(text: bytes, places: np.ndarray) -> np.ndarray:
    """One column for every place: hash of the bytes that its ``STEP`` strings share, the bytes before, those behind.

    The strings start at the place and at the ``STEP - 1`` places before it.  Bytes before and behind are packed into a
    number each, with a digit of its own for places outside the text.
    """
    data, shared = np.frombuffer(text, np.uint8), SPAN - STEP + 1
    places = places[(places >= 0) & (places + shared <= len(data))]
    hashes = np.zeros(len(places), np.uint64)
    for begin in range(0, len(data), PART):
        here = (places >= begin) & (places < begin + PART)
        if here.any():
            sums = _sums(data[begin : begin + PART + SPAN])
            hashes[here] = _hashes(sums, places[here] - begin, places[here] - begin + shared)
    padded = np.concatenate([np.full(STEP, _MISSING), data, np.full(STEP, _MISSING)])
    packed = lambda first: sum(padded[first + STEP + i].astype(np.int64) * _DIGITS**i for i in range(STEP - 1))
    return np.stack([hashes.view(np.int64), packed(places - STEP + 1), packed(places + shared), places])


def repeated_strings(shared: np.ndarray, before: np.ndarray, behind: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For distinct pieces, a bit for each of their strings that occurs again: bit i starts i bytes before the place."""
    digits = lambda packed: np.stack([packed // _DIGITS**i % _DIGITS for i in range(STEP - 1)], axis=1)
    texts = np.zeros((len(shared), 2 * STEP), np.int64)  # bytes before, a symbol for what is shared, bytes behind, an end
    for columns, packed in ((slice(0, STEP - 1), before), (slice(STEP, 2 * STEP - 1), behind)):
        found = digits(packed)
        texts[:, columns] = np.where(found == _MISSING, 1, found + 2)
    texts[:, STEP - 1] = 2 + _MISSING + np.unique(shared, return_inverse=True)[1]
    texts[:, -1] = 1
    symbols = np.append(texts.ravel(), 0)
    order = np.array(suffix_array(symbols.tolist()))
    strings = np.lib.stride_tricks.sliding_window_view(np.append(symbols, np.zeros(STEP, np.int64)), STEP)[order]
    whole = (strings > 1).all(axis=1)
    same = (strings[1:] == strings[:-1]).all(axis=1) & whole[1:]
    again = np.append(same, False) | np.append(False, same)
    owner, offset = np.divmod(order, 2 * STEP)
    again |= whole & (copies[np.minimum(owner, len(copies) - 1)] > 1)
    bits = np.zeros(len(shared), np.int64)
    hits = again & (offset < STEP) & (owner < len(shared))
    np.bitwise_or.at(bits, owner[hits], 1 << (STEP - 1 - offset[hits]))
    return bits


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), 1024):
            part = batch.slice(begin, 1024)
            found = [anchors((text.as_py() or "").encode("utf-8")) for text in part["text"]]
            keys = np.repeat(part["key"].to_numpy(), [f.shape[1] for f in found])
            columns = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, columns)], names=["key", "inside", "around", "first", "starts", "place"])


def _piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), 256):
            part = batch.slice(begin, 256)
            found = [pieces(t.as_py().encode("utf-8"), np.unique(p.values.to_numpy())) for t, p in zip(part["text"], part["places"])]
            keys = np.repeat(part["key"].to_numpy(), [f.shape[1] for f in found])
            columns = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, columns)], names=["key", "shared", "before", "behind", "place"])


def _sorted_pieces(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("shared", kind="stable")
    bits = np.zeros(len(group), np.int64)
    edges = np.flatnonzero(np.diff(group.shared.to_numpy(), prepend=group.shared.iloc[0] - 1))
    begin = 0
    while begin < len(group):  # whole groups only, as strings of one group are compared with each other
        later = edges[edges >= begin + PIECES_AT_ONCE]
        end = int(later[0]) if len(later) else len(group)
        part = group.iloc[begin:end]
        bits[begin:end] = repeated_strings(*(part[c].to_numpy() for c in ("shared", "before", "behind", "copies")))
        begin = end
    return group[["shared", "before", "behind"]].assign(strings=bits)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _joined(spans: pa.Array) -> pa.Array:
    """Spans (start * 2**31 + length) of one text, sorted, with those that overlap or touch made one."""
    results = []
    for span in spans:
        packed = np.sort(span.values.to_numpy())
        starts = packed >> 31
        ends = np.maximum.accumulate(starts + (packed & ((1 << 31) - 1)))
        new = np.append(True, starts[1:] > ends[:-1])
        firsts, lasts = starts[new], ends[np.append(new[1:], True)]
        results.append(np.stack([firsts, lasts], axis=1).ravel())
    return pa.array(results, pa.list_(pa.int64()))


_KEPT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])


@F.arrow_udf(_KEPT)
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, span in zip(texts, spans):
        data, edges = (text.as_py() or "").encode("utf-8"), span.as_py() or []
        kept = b"".join(data[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(data)]))
        rows.append({"kept": kept, "n_removed": len(data) - len(kept), "n_spans": len(edges) // 2})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``key, spans``: for each text with repeated bytes, the ends of the runs to remove; ``key`` hashes the text."""
    texts = documents.select(F.xxhash64("text").alias("key"), "text").where(F.octet_length("text") >= SPAN)
    found = texts.mapInArrow(_anchor_rows, "key long, inside long, around long, first long, starts long, place long")
    seen = lambda *by: F.count("*").over(Window.partitionBy(*by))
    narrow = found.select("key", "inside", "around", F.col("first").cast("int"), F.col("starts").cast("short"), F.col("place").cast("short"))
    turn = F.row_number().over(Window.partitionBy("inside", "around").orderBy("key", "first"))
    counted = narrow.withColumns({"turn": turn, "copies": seen("inside", "around")})
    counted = counted.withColumns({"n": seen("inside"), "fewest": F.min("copies").over(Window.partitionBy("inside"))})
    again = counted.where("n > 1").drop("n", "inside", "around").checkpoint()
    whole = again.where("copies > 1").select("key", "first", (F.col("starts") + SPAN - 1).alias("length"))

    anchor = F.col("first") + F.col("place")
    groups = F.sequence((anchor - F.col("first") - F.col("starts") + 1).cast("int"), F.col("place").cast("int"))
    edges = again.where("fewest = 1 and turn = 1").select("key", F.explode(F.array_distinct(F.transform(groups, lambda behind: anchor - F.floor(behind / STEP) * STEP))).alias("place"))
    asked = edges.groupBy("key").agg(F.collect_set("place").alias("places")).checkpoint()
    few = asked.agg(F.sum(F.size("places"))).first()[0] or 0
    asked = F.broadcast(asked) if few <= 10 * BROADCAST_KEYS else asked
    cut = texts.join(asked, "key").select("key", "text", "places").mapInArrow(_piece_rows, "key long, shared long, before long, behind long, place long")
    near = cut.withColumn("n", seen("shared")).where("n > 1").drop("n").checkpoint()
    distinct = near.groupBy("shared", "before", "behind").agg(F.count("*").alias("copies"))
    parts = -(-near.count() // PIECES_AT_ONCE) or 1
    judged = distinct.groupBy(F.pmod(F.xxhash64("shared"), F.lit(parts))).applyInPandas(_sorted_pieces, "shared long, before long, behind long, strings long")
    hits = near.join(judged.where("strings > 0"), ["shared", "before", "behind"])
    starts = F.filter(F.sequence(F.lit(0), F.lit(STEP - 1)), lambda i: F.expr("strings").bitwiseAND(F.call_function("shiftleft", F.lit(1), i)) != 0)
    singles = hits.select("key", F.explode(starts).alias("back"), "place").select("key", (F.col("place") - F.col("back")).alias("first"), F.lit(SPAN).alias("length"))

    packed = whole.unionByName(singles).select("key", (F.col("first").cast("long") * (1 << 31) + F.col("length")).alias("span"))
    return packed.groupBy("key").agg(F.collect_set("span").alias("spans")).select("key", _joined("spans").alias("spans"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` for every row."""
    spans = repeated_spans(documents).checkpoint()
    edges = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    spans = F.broadcast(spans) if edges <= 10 * BROADCAST_KEYS else spans
    cut = documents.withColumn("key", F.xxhash64("text")).join(spans, "key", "left").withColumn("__cut", _cut("text", "spans"))
    return cut.select(*(cut[c] for c in documents.columns), "__cut.*")
