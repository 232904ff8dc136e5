from datetime import date

from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_columns
from tillroll.functions.text import clean, composite_key, money, nth_word
from tillroll.operators.sales import discount


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("12,5",), ("1,005",), ("12,495",), (None,)], "t string")
    got = [r[0] for r in df.select(money("t")).collect()]
    assert [str(v) if v is not None else None for v in got] == ["12.50", "1.01", "12.50", None]


def test_composite_key_keeps_empty_parts(spark):
    df = spark.createDataFrame([("1", None, "3")], "a string, b string, c string")
    assert df.select(composite_key("a", "b", "c")).first()[0] == "1__3"


def test_discount_cases(spark):
    rows = [("200", "171"), ("10", "12"), ("0", "5"), (None, "5"), ("10", None)]
    df = spark.createDataFrame(rows, "r string, s string").select(
        F.col("r").cast("decimal(10,2)").alias("r"), F.col("s").cast("decimal(10,2)").alias("s"))
    got = [x[0] for x in df.select(discount(F.col("r"), F.col("s"))).collect()]
    assert got == [0.15, -0.2, 0.0, 0.0, None]


def test_name_words_and_clean(spark):
    df = spark.createDataFrame([("Ann",), ("Ann Marie Lee",), (None,)], "n string")
    got = df.select(clean(nth_word("n", 1)), clean(nth_word("n", 2))).collect()
    assert [tuple(r) for r in got] == [("ANN", ""), ("ANN", "MARIE"), ("n. a.", "n. a.")]


def test_calendar_iso_week_and_weekday(spark):
    df = spark.createDataFrame([(date(2021, 1, 3),)], "d date")
    cal = calendar_columns(F.col("d"))
    row = df.select(*[c.alias(n) for n, c in cal.items()]).first()
    assert row.day_of_week_number == 7 and row.weekend_flag is True
    assert row.week_of_year_number == 53 and row.year_value == 2021 and row.year_quarter == "2021-1"
    assert row.day_name == "SUNDAY" and row.month_name == "JANUARY"
