"""Surrogate keys and unknown members.

Keys are drawn like a database sequence: new rows get ``start + 1 ..
start + n`` and existing rows are never renumbered.  A global ``row_number``
would run in one task, so rows are numbered inside buckets and each bucket is
shifted by the number of rows in the buckets before it.  Only the per-bucket
counts (one row per bucket, a fixed number) are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import UNKNOWN_KEY
from tillroll.session import ensure_checkpoint_dir


def _buckets(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def max_key(existing: DataFrame, key: str) -> DataFrame:
    """One-row frame ``_start``: the highest key in use, at least 0 (the -1 member never counts).

    It stays lazy: the maximum is computed inside the job that uses it.
    """
    return existing.agg(F.greatest(F.coalesce(F.max(key), F.lit(0)), F.lit(0)).cast("bigint").alias("_start"))


def assign_keys(
    new: DataFrame, key: str, start: int | DataFrame, order: list[str], ordered: bool = False,
    numbered_from: DataFrame | None = None,
) -> DataFrame:
    """Number ``new`` rows ``start + 1 ..`` into column ``key``.

    ``order`` must make rows unique; it fixes the numbering so a retried load
    draws the same keys.  With ``ordered=True`` keys also follow ``order``
    (range buckets); otherwise buckets are hash buckets of ``order``, which
    spreads any skew in the leading sort column evenly.

    Where ``order`` is one column that numbers the rows already, ``numbered_from``
    is a one-row frame with its lowest number.  The keys are then these numbers
    moved behind ``start``, and no row is stored or shuffled for them.
    """
    if numbered_from is not None:
        if not isinstance(start, DataFrame):
            start = new.sparkSession.range(1).select(F.lit(start).alias("_start"))
        begin = start.crossJoin(numbered_from.toDF("_first"))
        return new.crossJoin(F.broadcast(begin)).withColumn(
            key, (F.col("_start") + F.col(order[0]) - F.col("_first") + 1).cast("bigint")).drop("_start", "_first")
    spark = new.sparkSession
    n = _buckets(spark)
    if ordered:
        bucketed = new.repartitionByRange(n, *order).withColumn("_b", F.spark_partition_id())
    else:
        bucketed = new.withColumn("_b", F.pmod(F.xxhash64(*order), F.lit(n)).cast("int"))
    # The rows are used twice, for the counts and for the numbering.  They are stored in between: whatever made them runs
    # once, and range bounds, which every evaluation samples anew, stay the same.
    ensure_checkpoint_dir(spark)
    bucketed = bucketed.checkpoint()
    within = Window.partitionBy("_b").orderBy(*order)
    numbered = bucketed.withColumn("_rn", F.row_number().over(within))
    counts = bucketed.groupBy("_b").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if isinstance(start, DataFrame):
        # Both sides are tiny: one row per bucket, and the one-row start.
        offsets = offsets.withColumn("_one", F.lit(1)).join(start.withColumn("_one", F.lit(1)), "_one").drop("_one")
    else:
        offsets = offsets.withColumn("_start", F.lit(start).cast("bigint"))
    # ``offsets`` has at most one row per bucket, a size fixed by configuration.
    keyed = numbered.join(F.broadcast(offsets), "_b")
    return keyed.withColumn(key, (F.col("_start") + F.col("_off") + F.col("_rn")).cast("bigint")).drop(
        "_b", "_rn", "_off", "_start"
    )


def key_runs(members: DataFrame, number: str, key: str, most: int = 100) -> list[tuple[int, int, int]] | None:
    """Runs of ``members`` whose unique ``key`` is their ``number`` plus a constant, as (first number, last number, constant).

    None where a run has a gap or there are more than ``most`` of them; then only a join tells the key of a number.
    """
    shift = (F.col(key) - F.col(number)).alias("shift")
    runs = members.groupBy(shift).agg(F.min(number).alias("lo"), F.max(number).alias("hi"), F.count(number).alias("n")).limit(most + 1).collect()
    if len(runs) > most or any(r.n != r.hi - r.lo + 1 for r in runs):
        return None
    return [(r.lo, r.hi, r.shift) for r in runs]


def key_from_runs(number: Column, runs: list[tuple[int, int, int]]) -> Column:
    """The key that ``runs`` give ``number``; the unknown key where none holds it."""
    return F.coalesce(*(F.when(number.between(lo, hi), number + shift) for lo, hi, shift in runs), F.lit(UNKNOWN_KEY)).cast("bigint")


def number_in_place(new: DataFrame, key: str, start: DataFrame) -> DataFrame:
    """Give ``new`` rows unique keys above ``start`` in column ``key`` without storing or shuffling them.

    The keys have gaps between the parts that the rows lie in, and another run may draw other ones, so the result is to be
    written as it lies and read from there.
    """
    return new.withColumn("_n", F.monotonically_increasing_id()).crossJoin(F.broadcast(start)).withColumn(
        key, F.col("_start") + F.col("_n") + 1).drop("_n", "_start")


def unknown_member(spark: SparkSession, ddl: str, key_columns: tuple[str, ...], overrides: dict[str, object]) -> DataFrame:
    """The -1 row of a table: key columns -1, text 'n. a.', other columns from ``overrides``."""
    from pyspark.sql.types import StringType

    schema = spark.createDataFrame([], ddl).schema
    cols = []
    for field in schema.fields:
        if field.name in overrides:
            value = overrides[field.name]
            cols.append((F.lit(value) if not isinstance(value, Column) else value).cast(field.dataType).alias(field.name))
        elif field.name in key_columns:
            cols.append(F.lit(UNKNOWN_KEY).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(F.lit("n. a.").alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return spark.range(1).select(*cols)


def seed_unknown_member(table: DataFrame, member: DataFrame, key: str) -> DataFrame:
    """``table`` plus ``member`` when no row has key -1; running it twice changes nothing."""
    missing = member.join(table.select(key).where(F.col(key) == UNKNOWN_KEY).limit(1), key, "left_anti")
    return table.unionByName(missing)
