from datetime import datetime

from pyspark.sql import functions as F

from tillroll.operators.keys import assign_keys
from tillroll.operators.scd import HISTORY_DDL, employee_batches, merge_history
from tillroll.schemas import OFFLINE
from tests.feeds import feed_rows, union


def test_assign_keys_dense_unique_after_start(spark):
    df = spark.range(0, 500).select(F.format_string("k%04d", "id").alias("k"))
    keyed = assign_keys(df, "key", 41, ["k"]).collect()
    keys = sorted(r.key for r in keyed)
    assert keys == list(range(42, 542))


def test_assign_keys_ordered_follows_sort_order(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "d", "c", "10", "9"]], "k string")
    keyed = {r.k: r.key for r in assign_keys(df, "key", 7, ["k"], ordered=True).collect()}
    assert [keyed[k] for k in sorted(keyed)] == list(range(8, 14))


def test_type2_history_a_b_a_new_and_absent(spark):
    empty = spark.createDataFrame([], HISTORY_DDL)
    batches = [
        ("2024-01-01 00:00:00", [{"id": "1", "emp_email": "a@x.test"}, {"id": "2", "emp_id": "e2"}]),
        ("2024-02-01 00:00:00", [{"id": "3", "emp_email": "b@x.test"}]),
        ("2024-03-01 00:00:00", [{"id": "4", "emp_email": "a@x.test", "sales_date": "2024-02-20"},
                                 {"id": "5", "emp_email": "b@x.test", "sales_date": "2024-02-10"}]),
    ]
    rows = union([feed_rows(spark, OFFLINE, r, f"f{i}", ts) for i, (ts, r) in enumerate(batches)])
    history = merge_history(empty, employee_batches(rows, "arrived_at")).collect()
    e1 = sorted((r for r in history if r.employee_src_id == "e1"), key=lambda r: r.start_dt)
    assert [r.email for r in e1] == ["A@X.TEST", "B@X.TEST", "A@X.TEST"]
    assert [r.is_active for r in e1] == [False, False, True]
    assert e1[0].end_dt == e1[1].start_dt and e1[1].end_dt == e1[2].start_dt
    assert e1[2].end_dt == datetime(9999, 12, 31)
    assert len({r.employee_id for r in e1}) == 1
    e2 = [r for r in history if r.employee_src_id == "e2"]
    assert len(e2) == 1 and e2[0].is_active and e2[0].employee_id != e1[0].employee_id


def test_ordered_keys_are_unique_in_a_large_table(spark):
    rows = spark.range(350_000).select(
        F.concat(F.lit("e"), F.col("id")).alias("emp_id"), F.sha2(F.col("id").cast("string"), 256).alias("email"))
    keyed = assign_keys(rows, "key", 0, ["emp_id"], ordered=True)
    assert keyed.agg(F.count_distinct("key"), F.min("key"), F.max("key")).first()[:] == (350_000, 1, 350_000)
