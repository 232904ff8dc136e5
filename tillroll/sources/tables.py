"""Reading the delivered tables (one Parquet dataset per table under a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import Feed, ONLINE


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed_table_name(feed: Feed) -> str:
    return "online_feed" if feed is ONLINE else "offline_feed"


def read_feed_rows(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """Delivered rows of one feed: the feed columns plus file_name and arrived_at."""
    return read_table(spark, tables_dir, feed_table_name(feed))
