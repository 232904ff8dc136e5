"""Quality grades, language ID, Hilbert shards and top-k search on small tables, with odd rows."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import corpus_jobs, hilbert_shards, language_id, quality, top_k


def test_held_out_languages_are_right(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    languages = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = corpus_jobs.document_languages(spark, tables).where("held_out").join(languages.where("lang is not null"), "doc_id")
    right, all_rows = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert all_rows > 100 and right > 0.95


def test_copies_of_a_text_give_one_passage(spark):
    rows = [(f"text {'abc'[i % 3]}", "xx") for i in range(1500)] + [("text a", "yy")]
    passages = language_id.labelled_passages(spark.createDataFrame(rows, "text string, lang string"), per_language=10)
    assert passages == [("text a", "xx"), ("text a", "yy"), ("text b", "xx"), ("text c", "xx")]


def test_grades_tell_good_texts_from_bad(spark):
    good = [f"plain sentence number {i} about rivers and hills" for i in range(150)]
    poor = [f"### {i} $$$ %%% ### {i}" for i in range(60)]
    rude = [f"you idiot number {i} about rivers" for i in range(60)]  # made up for the test
    graded = [*((t, 2) for t in good), *((t, 1) for t in poor), *((t, 0) for t in rude)]
    slots, ends = quality.text_slots([text for text, _ in graded[::2]])
    model = quality.fit(slots, ends, np.array([grade for _, grade in graded[::2]]))
    tails = model.tails(*quality.text_slots([text for text, _ in graded[1::2]]))
    assert np.mean((tails >= 0.5).sum(axis=1) == [grade for _, grade in graded[1::2]]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x " * 100_000,)], "text string")
    assert odd.select(quality.grade_column(spark, F.col("text"), model, 2).alias("g")).where("g.expected_grade between 0 and 2").count() == 3


@pytest.mark.parametrize(("columns", "bits"), [(1, 3), (2, 3), (3, 2), (4, 2)])
def test_curve_visits_neighbours(columns, bits):
    points = sorted(product(range(1 << bits), repeat=columns), key=lambda p: hilbert_shards.curve_position(p, bits))
    assert sorted(hilbert_shards.curve_position(p, bits) for p in points) == list(range(1 << bits * columns))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(points, points[1:]))


@pytest.mark.parametrize("count", [0, 3, 500])
def test_runs_are_gapless_and_even(spark, count):
    rows = [(i % 50 or None, "x" * (i % 7)) for i in range(count)]
    table = hilbert_shards.with_text_rank(spark.createDataFrame(rows, "id long, name string"), "name", "rank").checkpoint()
    ordered = hilbert_shards.order_rows(table, {"id": F.col("id"), "name": F.col("rank")}).checkpoint()
    shards: dict[int, list[int]] = {}
    for row in hilbert_shards.cut_runs(ordered, 16).collect():
        shards.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    sizes = [len(shards.get(i, [])) for i in range(16)]
    assert sum(sizes) == count and max(sizes) - min(sizes) <= 1


def test_ranks_follow_whole_texts(spark):
    texts = ["https://b.example/2", "https://b.example/10", "", None, "https://a.example/", "https://b.example/2", "é", "z"]
    ranked = hilbert_shards.with_text_rank(spark.createDataFrame([(t,) for t in texts], "name string"), "name", "rank").collect()
    assert sorted(r.name for r in ranked if r.name is not None) == sorted(t for t in texts if t is not None)
    ranks = {r.name: r["rank"] for r in ranked}
    assert ranks.pop(None) is None
    assert sorted(ranks, key=ranks.get) == sorted(ranks, key=str.encode)


def test_a_filter_on_either_column_reads_few_shards(spark):
    rows = [(i, f"https://host{i * 7 % 8}.example/") for i in range(1600)]
    table = hilbert_shards.with_text_rank(spark.createDataFrame(rows, "id long, source string"), "source", "rank").checkpoint()
    ordered = hilbert_shards.order_rows(table, {"id": F.col("id"), "source": F.col("rank")}).checkpoint()
    placed = hilbert_shards.cut_runs(ordered, 16).select("id", "source", "shard").collect()
    for source in {r.source for r in placed}:
        assert len({r.shard for r in placed if r.source == source}) <= 8
    for first in range(0, 1600, 200):
        assert len({r.shard for r in placed if first <= r.id < first + 200}) <= 8


def test_search_equals_brute_force(spark):
    chance = np.random.default_rng(5)
    rows = [(i, [float(x) for x in chance.normal(size=8)]) for i in range(400)]
    rows += [(400, rows[0][1]), (401, None), (402, [float("nan")] * 8), (None, rows[1][1]), (403, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", top_k.whole_components(F.col("embedding"), 256).alias("vector"))
    found = top_k.search(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    known = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:401]}
    expected = []
    for query in range(0, 401, 50):
        best = sorted((-int(known[query] @ v), i) for i, v in known.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
