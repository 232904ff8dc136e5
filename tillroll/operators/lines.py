"""Feed lines: delivered rows made distinct over the feed columns.

A feed file may repeat a row, and later files may resend it unchanged.  A *line*
is one distinct combination of the feed columns (NULL equal to NULL); its
``refresh_dt`` is the earliest arrival among its copies, which is the time it
would have been staged when files are staged in arrival order.  A corrected
resend (same id, another price) is a line of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import Feed

#: Bits of the map that marks repeated lines: 4 MB, however many lines there are.
_MARKS = 1 << 25


def row_key(columns: Iterable[str]) -> list[Column]:
    """Two hashes, ``k1`` and ``k2``, that stand for the values of ``columns``.

    Hashes pass over NULL, so the second one takes in where the NULLs are.
    """
    columns = list(columns)
    return [F.xxhash64(*columns).alias("k1"), F.xxhash64(*(F.col(c).isNull() for c in columns), *columns).alias("k2")]


def distinct_lines(rows: DataFrame, feed: Feed, arrival: str = "arrived_at") -> DataFrame:
    """One row per distinct combination of the feed columns, with ``refresh_dt``.

    Lines are told apart by their key of 128 bits, so the shuffle carries only that key and the columns that are used
    later; Spark drops the others.  Rows are dealt out before they are grouped: as nearly all are distinct, grouping them
    where they are read would hold a whole file block in memory and save nothing.
    """
    dealt = rows.select(*feed.columns, arrival, *row_key(feed.columns)).repartition("k1", "k2")
    # All copies of a line are equal, so the smallest value of a column is the line's value.
    return dealt.groupBy("k1", "k2").agg(*_values(feed), F.min(arrival).alias("refresh_dt")).drop("k1", "k2")


def lines_to_stage(rows: DataFrame, staged: DataFrame, feed: Feed, month: Column, arrival: str = "arrived_at") -> DataFrame:
    """The distinct lines of ``rows`` that ``staged`` does not have, with ``refresh_dt`` and ``sale_month``.

    Of staged lines only the keys are shuffled, and each new line travels as one JSON text, which takes about half the room of
    its many short columns.  The lines come out dealt by month, each month in several parts that grow in number with the
    shuffle partitions, so that they can be written by month as they lie.
    """
    parts = 1 + int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")) // 12
    place = ["sale_month", "_part", "k1", "k2"]
    line = F.to_json(F.array(*feed.columns)).alias("_line")
    new = rows.select(line, F.col(arrival).alias("refresh_dt"), month.alias("sale_month"), *row_key(feed.columns))
    old = staged.select("sale_month", *row_key(feed.columns), F.lit(True).alias("_old"))
    dealt = new.unionByName(old, allowMissingColumns=True).withColumn("_part", F.pmod("k1", F.lit(parts)))
    lines = dealt.repartition("sale_month", "_part").groupBy(*place).agg(
        F.min("_line").alias("_line"), F.min("refresh_dt").alias("refresh_dt"), F.max("_old").alias("_old"))
    values = lines.where("_old is null").select(F.from_json("_line", "array<string>").alias("_values"), "refresh_dt", "sale_month")
    return values.select(*(F.col("_values")[i].alias(c) for i, c in enumerate(feed.columns)), "refresh_dt", "sale_month")


def _key_hash(key: Feed | list[str]) -> Column:
    return row_key(key.columns if isinstance(key, Feed) else key)[0]


def repeat_marks(rows: DataFrame, staged: DataFrame, key: Feed | list[str]) -> DataFrame:
    """A bitmap of fixed size that marks every line that comes twice in ``rows`` or is in ``staged`` as well.

    ``key`` tells which lines count as the same: those of a feed that are equal in all its columns, or in the named ones.
    Only one hash per line is shuffled for it.  Some other lines share a marked bit, so a marked line may be repeated and one
    without a mark is not.
    """
    hashes = rows.select(_key_hash(key)).unionByName(staged.select(_key_hash(key))).repartition("k1")
    bit = F.pmod("k1", F.lit(_MARKS))
    again = hashes.groupBy("k1").count().where("count > 1").select(
        F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_bit"))
    return again.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")).checkpoint()


def split_by_marks(rows: DataFrame, marks: DataFrame, key: Feed | list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that are certainly not repeated, and those that may be; neither is shuffled."""
    bit = F.pmod(_key_hash(key), F.lit(_MARKS))
    placed = rows.withColumns({"_bucket": F.bitmap_bucket_number(bit), "_bit": F.bitmap_bit_position(bit)})
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    told = placed.join(F.broadcast(marks), "_bucket", "left").withColumn("_marked", marked)
    return told.where("not _marked").select(*rows.columns), told.where("_marked").select(*rows.columns)


def _values(feed: Feed) -> list[Column]:
    return [F.min(c).alias(c) for c in feed.columns]


def earliest_first(*extra: str) -> list[Column]:
    """Sort fields for "earliest line by (refresh_dt, sales_date, id)", NULLs last.

    Extra column names make the order total, so the chosen variant is repeatable.
    """
    fields = [F.col("refresh_dt").alias("o_refresh")]
    for name in ("sales_date", "id", *extra):
        fields.append(F.col(name).isNull().alias(f"o_{name}_null"))
        fields.append(F.col(name).alias(f"o_{name}"))
    return fields


def earliest_variant(
    lines: DataFrame, keys: list[Column | str], values: dict[str, Column], tie_break: tuple[str, ...] = ()
) -> DataFrame:
    """Per key, the values of its earliest line by (refresh_dt, sales_date, id).

    Implemented as ``min`` over a struct whose leading fields are the sort order:
    a plain hash aggregate with partial aggregation, so skewed keys are combined
    map-side instead of being sorted in one task.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    order = earliest_first(*tie_break)
    payload = [v.alias(name) for name, v in values.items()]
    picked = lines.groupBy(*key_cols).agg(F.min(F.struct(*order, *payload)).alias("_v"))
    return picked.select(*[F.col(c) for c in picked.columns if c != "_v"],
                         *[F.col(f"_v.{name}").alias(name) for name in values])
