"""Warehouse storage: one Parquet dataset per table, one partition per load batch.

Every load run has a batch number.  Each table keeps what a batch added under
``load_batch=<n>`` (plus the table's own partition columns, e.g. the sale month
of staging and the fact), written with dynamic partition overwrite so a retried
run replaces exactly its own partitions and nothing else.  A run reads the
state left by earlier batches only, so its result does not depend on how far a
failed attempt got.  Type-2 tables are written as a full snapshot per batch
(never over their input); their current state is the latest snapshot.

A batch is complete once its load marks are written (the last step), so the
next run's number is one more than the last batch with marks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lines import row_key


@dataclass(frozen=True)
class TableSpec:
    ddl: str
    partitions: tuple[str, ...] = ()
    snapshot: bool = False
    #: Columns that tell a row of the table from all others; only tables that have them can lose rows.
    key: tuple[str, ...] = ()


BATCH = "load_batch"


class Warehouse:
    """A warehouse rooted at a folder the whole cluster can read and write."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, TableSpec]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _schema_ddl(self, table: str) -> str:
        spec = self.tables[table]
        parts = "".join(f", {p} string" for p in spec.partitions)
        return f"{spec.ddl}{parts}, {BATCH} int"

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self._schema_ddl(table))

    def exists(self, table: str) -> bool:
        """Whether ``table`` has been written (asks the cluster's file system, not the driver's disk)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))

    def read_all(self, table: str, upto: int = 1 << 30) -> DataFrame:
        """Every stored row of ``table`` with its batch, or an empty table if never written.

        Rows that a batch up to ``upto`` took back are left out.
        """
        if not self.exists(table):
            return self.empty(table)
        rows = self.spark.read.schema(self._schema_ddl(table)).parquet(self.path(table))
        if not self.tables[table].key or not self.exists(f"withdrawn/{table}"):
            return rows
        gone = self.spark.read.schema(f"_k1 bigint, _k2 bigint, _gone_in int, {BATCH} int").parquet(self.path(f"withdrawn/{table}"))
        return rows.join(gone.where(F.col(BATCH) <= upto).drop(BATCH), self._is_gone(table), "left_anti")

    def _is_gone(self, table: str) -> Column:
        k1, k2 = row_key(self.tables[table].key)
        return (k1 == F.col("_k1")) & (k2 == F.col("_k2")) & (F.col(BATCH) < F.col("_gone_in"))

    def withdraw(self, table: str, rows: DataFrame, batch: int) -> None:
        """Take back ``rows``, which have the key columns of ``table``, as far as batches before ``batch`` wrote them.

        Only their keys are stored; the files that hold the rows stay as they are.
        """
        k1, k2 = row_key(self.tables[table].key)
        gone = rows.select(k1.alias("_k1"), k2.alias("_k2"), F.lit(batch).alias("_gone_in"), F.lit(batch).alias(BATCH)).distinct()
        gone.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path(f"withdrawn/{table}"))

    def batches(self, table: str, upto: int) -> DataFrame:
        """Rows added by batches up to and including ``upto`` (partition-pruned)."""
        return self.read_all(table, upto).where(F.col(BATCH) <= upto)

    def state(self, table: str, before: int) -> DataFrame:
        """The table as left by batches before ``before``, without the batch column."""
        return self.as_of(table, before - 1)

    def as_of(self, table: str, upto: int) -> DataFrame:
        """The table as left by batches up to ``upto``, without the batch column."""
        spec = self.tables[table]
        rows = self.batches(table, upto)
        if spec.snapshot:
            # Keep the latest snapshot only; the one-row maximum is broadcast.
            latest = rows.agg(F.max(BATCH).alias("_latest"))
            rows = rows.join(F.broadcast(latest), F.col(BATCH) == F.col("_latest"), "left_semi")
        return rows.drop(BATCH, *spec.partitions)

    def latest_batch(self, table: str, upto: int) -> int:
        value = self.read_all(table).where(F.col(BATCH) <= upto).agg(F.max(BATCH)).first()[0]
        return int(value) if value is not None else -1

    def current(self, table: str) -> DataFrame:
        return self.as_of(table, 1 << 30)

    def write(self, table: str, rows: DataFrame, batch: int, partition_values: dict | None = None, packed: bool = False) -> int:
        """Store ``rows`` as batch ``batch`` of ``table``; returns the number of rows written.

        The count is taken by an observation on the write itself, so the rows are
        computed once.  ``packed`` rows lie in parts of a good file size already, each
        with few of the table's partitions, and are written without another shuffle.
        """
        spec = self.tables[table]
        cols = [c for c in self.spark.createDataFrame([], spec.ddl).columns]
        extra = partition_values or {}
        out = rows.select(*cols, *[extra[p].alias(p) for p in spec.partitions], F.lit(batch).alias(BATCH))
        # Rebalance by the partition columns: AQE packs small outputs into few files
        # and splits a large month into advisory-sized files, so no task writes a
        # whole month and no partition is a swarm of tiny files.
        if not packed:
            out = out.hint("rebalance", *spec.partitions)
        obs = Observation(f"{table}_{batch}_{uuid.uuid4().hex[:8]}")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*spec.partitions, BATCH)
            .parquet(self.path(table))
        )
        return int(obs.get.get("rows", 0) or 0)
