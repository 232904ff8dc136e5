"""Distinct lines: which copies are one line, and what their shuffle carries."""

import re

from pyspark.sql import functions as F

from tests.feeds import feed_rows, union
from tillroll.operators.keys import assign_keys, key_from_runs, key_runs, number_in_place
from tillroll.operators.lines import distinct_lines, lines_to_stage, repeat_marks, split_by_marks
from tillroll.plans.warehouse import staging_month
from tillroll.schemas import ONLINE


def _rows(spark):
    early = [{}, {}, {"email": None, "gender": "x"}, {"email": "x", "gender": None}]
    late = [{}, {"sale_price": "170,00"}, {"id": None, "sales_date": None}]
    return union([feed_rows(spark, ONLINE, late, "b.csv", "2024-03-01 00:00:00"), feed_rows(spark, ONLINE, early, "a.csv", "2024-02-01 00:00:00")])


def test_copies_are_one_line_with_its_earliest_arrival(spark):
    rows = _rows(spark)
    expected = rows.groupBy(*ONLINE.columns).agg({"arrived_at": "min"}).collect()
    lines = distinct_lines(rows, ONLINE)
    assert lines.columns == [*ONLINE.columns, "refresh_dt"]
    assert sorted(map(str, map(tuple, lines.collect()))) == sorted(map(str, map(tuple, expected)))
    assert len(expected) == 5


def test_only_columns_in_use_are_shuffled(spark, capsys):
    distinct_lines(_rows(spark), ONLINE).groupBy("brand").count().explain("formatted")
    shuffled = [re.sub(r"#\d+L?", "", columns) for columns in re.findall(r"Exchange *\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)]
    assert "brand, k1, k2" in shuffled


def test_staging_takes_only_lines_it_does_not_have(spark):
    rows = _rows(spark)
    staged = feed_rows(spark, ONLINE, [{}], "old.csv", "2024-01-31 00:00:00").withColumn("sale_month", staging_month())
    new = lines_to_stage(rows, staged, ONLINE, staging_month())
    assert new.columns == [*ONLINE.columns, "refresh_dt", "sale_month"]
    assert new.count() == 4
    assert {r.sale_month for r in new.collect()} == {"2024-01", "undated"}
    assert lines_to_stage(rows, staged.limit(0), ONLINE, staging_month()).count() == 5


def test_numbered_rows_keep_their_order_behind_the_highest_key(spark):
    rows = spark.range(11, 15).withColumnRenamed("id", "sale_id")
    keyed = assign_keys(rows, "key", 7, ["sale_id"], numbered_from=rows.selectExpr("min(sale_id)"))
    assert {r.sale_id: r.key for r in keyed.collect()} == {11: 8, 12: 9, 13: 10, 14: 11}
    assert "Exchange hashpartitioning" not in keyed._jdf.queryExecution().executedPlan().toString()


def test_staged_lines_travel_as_one_text_and_arrive_unchanged(spark, capsys):
    # Texts made up for this test: quotes, separators, line ends, blanks, nothing at all.
    odd = {"first_name": 'a"b\\', "last_name": "", "email": None, "brand": " x;,\t\n", "town": "\u00e9\u4e2d\u0001", "item_name": "null"}
    rows = feed_rows(spark, ONLINE, [odd, odd], "a.csv", "2024-02-01 00:00:00")
    new = lines_to_stage(rows, rows.limit(0).withColumn("sale_month", staging_month()), ONLINE, staging_month())
    expected = rows.select(*ONLINE.columns).distinct().collect()
    assert new.select(*ONLINE.columns).collect() == expected
    new.explain("formatted")
    shuffled = re.findall(r"Exchange *\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and all("_line" in columns and "brand" not in columns for columns in shuffled)


def test_rows_numbered_in_place_get_unique_keys_without_a_shuffle(spark):
    rows = spark.range(0, 1000, 1, 7)
    keyed = number_in_place(rows, "key", spark.range(41, 42).toDF("_start"))
    assert keyed.columns == ["id", "key"]
    keys = {r.key for r in keyed.collect()}
    assert len(keys) == 1000 and min(keys) == 42
    assert "Exchange hashpartitioning" not in keyed._jdf.queryExecution().executedPlan().toString()


def test_only_lines_that_may_be_repeated_are_set_apart(spark):
    many = spark.range(2000).select(F.col("id").cast("string").alias("_id"))
    rows = feed_rows(spark, ONLINE, [{}], "a.csv", "2024-02-01 00:00:00").crossJoin(many).withColumn("id", F.col("_id")).drop("_id")
    staged = rows.where("id between 100 and 149")
    delivered = rows.unionByName(rows.where("id < 50"))
    marks = repeat_marks(delivered, staged, ONLINE)
    once, others = split_by_marks(delivered, marks, ONLINE)
    assert once.columns == others.columns == delivered.columns
    assert "Exchange hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    set_apart = sorted(int(r.id) for r in others.collect())
    assert {*range(50), *range(100, 150)} <= set(set_apart) and len(set_apart) < 170
    assert sorted([*set_apart, *(int(r.id) for r in once.collect())]) == sorted([*range(2000), *range(50)])


def test_runs_of_keys_stand_for_a_join_only_without_gaps(spark):
    members = spark.createDataFrame([(1, 11), (2, 12), (3, 13), (7, 14), (8, 15)], "n bigint, k bigint")
    runs = key_runs(members, "n", "k")
    assert sorted(runs) == [(1, 3, 10), (7, 8, 7)]
    asked = spark.createDataFrame([(-1,), (2,), (5,), (8,), (None,)], "n bigint").select("n", key_from_runs(F.col("n"), runs).alias("k"))
    assert {r.n: r.k for r in asked.collect()} == {-1: -1, 2: 12, 5: -1, 8: 15, None: -1}
    assert key_runs(members.where("n <> 2"), "n", "k") is None
    assert key_runs(members, "n", "k", most=1) is None
    assert key_runs(members.limit(0), "n", "k") == []
