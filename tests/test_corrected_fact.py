"""Corrected sales: files one by one give what all files at once give.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from tillroll.plans import corrected_fact
from tillroll.plans.warehouse import LoadRun, open_warehouse
from tillroll.schemas import OFFLINE, ONLINE
from tillroll.session import work_folder
from tests.feeds import feed_rows, union

FILES = [
    ("on_1.csv", "2024-02-01 10:00:00", [{"id": "1"}, {"id": "2"}, {"id": None}, {"id": "3", "sales_date": None}, {"id": "4"}]),
    # A new price, a moved date, a first date, an unchanged line, and a second line without an id.
    ("on_2.csv", "2024-03-01 10:00:00", [
        {"id": "1", "sale_price": "150,00"}, {"id": "2", "sales_date": "2024-02-03"}, {"id": "3", "sales_date": "2024-02-09"}, {"id": "4"},
        {"id": None, "quantity": "5"}]),
    # The first version again, which does not come back; two last versions that arrived together; the only sale of a month leaves it.
    ("on_3.csv", "2024-04-01 10:00:00", [{"id": "1"}, {"id": "4", "quantity": "7"}, {"id": "4", "quantity": "8"}, {"id": "2", "sales_date": "2024-03-03"},
                                         {"id": "3", "sales_date": "2024-03-09"}]),
]


def _published(spark, batches):
    wh = open_warehouse(spark, work_folder(spark, "test-corrected"))
    empty = feed_rows(spark, OFFLINE, [{}], "off.csv", "2024-01-01 00:00:00").limit(0)
    for number, files in enumerate(batches, 1):
        run = LoadRun(wh, number, "2024-05-01 00:00:00", None)
        run.stage(ONLINE, union([feed_rows(spark, ONLINE, rows, name, at) for name, at, rows in files]))
        run.stage(OFFLINE, empty)
        corrected_fact.publish(wh, number)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    return rows(corrected_fact.corrected_sales(wh)), rows(corrected_fact.replaced_sales(wh)), corrected_fact.corrected_sales(wh)


def test_file_by_file_equals_all_at_once(spark):
    one_by_one, replaced, table = _published(spark, [[f] for f in FILES])
    at_once, replaced_at_once, _ = _published(spark, [FILES])
    assert one_by_one == at_once and replaced == replaced_at_once
    kept = {(r.line_id, str(r.event_dt), r.quantity, str(r.sale_price), r.n_replaced) for r in table.collect()}
    assert kept == {
        ("1", "2024-01-05", 2, "150.00", 1), ("2", "2024-03-03", 2, "171.00", 2), ("3", "2024-03-09", 2, "171.00", 2),
        ("4", "2024-01-05", 7, "171.00", 1), ("4", "2024-01-05", 8, "171.00", 1),
        (None, "2024-01-05", 2, "171.00", 0), (None, "2024-01-05", 5, "171.00", 0)}
    assert len(replaced) == 6
    assert table.where(F.col("month") == "2024_02").count() == 0


def test_only_sales_with_several_versions_are_shuffled(spark):
    rows = [("online", str(i), i) for i in range(500)]
    new = spark.createDataFrame(rows + [("online", "7", 900), ("online", None, 1), ("online", None, 2)], "channel string, line_id string, n int")
    old = spark.createDataFrame([("online", "8", 901), ("offline", "9", 902), ("online", "no new line", 903)], new.schema)
    once, versions = corrected_fact.split_versions(new, old)
    assert "Exchange hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    parted = [{r.n for r in part.collect() if r.line_id is not None} for part in (once, versions)]
    assert {7, 8, 900, 901} <= parted[1] and len(parted[1]) < 20
    assert parted[0] | parted[1] == {*range(500), 900, 901} and not parted[0] & parted[1]
    assert once.where("line_id is null").count() == 2
