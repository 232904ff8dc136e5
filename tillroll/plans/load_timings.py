"""How long each step of a load takes, and which steps grow fastest with the input."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import attach_scalar
from tillroll.plans.storage import BATCH, Warehouse
from tillroll.plans.tables import LOADED_TABLES
from tillroll.plans.warehouse import STAGING


def step_timings(wh: Warehouse, batch: int) -> DataFrame:
    """``procedure_name, input_lines, n_records, minutes, log_message`` of every logged step of a batch that writes a table.

    ``input_lines`` is the number of lines that the batch staged, the same in every row.  Steps that failed are listed too.
    """
    staged = [t.upper() + "_LOAD" for t in STAGING.values()]
    log = wh.read_all("mta_logs").where((F.col(BATCH) == batch) & F.col("procedure_name").isin([t.upper() + "_LOAD" for t in LOADED_TABLES]))
    lines = log.where(F.col("procedure_name").isin(staged)).agg(F.coalesce(F.sum("n_records"), F.lit(0)).alias("input_lines"))
    seconds = (F.unix_micros(F.col("ended_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 1e6
    return attach_scalar(log, lines).select(
        "procedure_name", "input_lines", "n_records", F.greatest(seconds / 60, F.lit(0.0)).alias("minutes"), "log_message")


def remember(timings: DataFrame, folder: str) -> None:
    """Append a run's timings to the lasting log in ``folder``."""
    timings.withColumn("run", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(folder)


def growth_by_step(remembered: DataFrame) -> DataFrame:
    """Per step the power of the input with which its minutes grow, between the smallest and the largest remembered input.

    1 means in proportion.  It is NULL as long as all runs had the same input.
    """
    known = remembered.where("log_message = 'SUCCESS' and minutes > 0 and input_lines > 0")
    by_size = known.groupBy("procedure_name", "input_lines").agg(F.avg("minutes").alias("minutes"))
    size = F.col("input_lines")
    ends = by_size.groupBy("procedure_name").agg(
        F.min(size).alias("least_lines"), F.max(size).alias("most_lines"),
        F.min_by("minutes", size).alias("least_minutes"), F.max_by("minutes", size).alias("most_minutes"))
    power = F.log(F.col("most_minutes") / F.col("least_minutes")) / F.log(F.col("most_lines") / F.col("least_lines"))
    return ends.withColumn("growth", F.when(F.col("most_lines") > F.col("least_lines"), power))
