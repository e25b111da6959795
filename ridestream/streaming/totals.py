"""Running totals per key whose state is Spark's own.

A stream adds up what each micro-batch brings per key and appends these sums, numbered
by step. A second stream keeps the totals of all keys in Spark's streaming state and
emits the changed ones. What a key had before a step follows from its new total, less
the sums since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestream.sinks.tables import append_once, partition_values
from ridestream.streaming.runner import start

STEP = "step"


def add_sums(sums: DataFrame, folder: str, step: int) -> None:
    """Append the sums of one micro-batch: key columns and ``added``."""
    append_once(sums, f"{folder}/sums", STEP, step)


def carry_totals(spark: SparkSession, folder: str, key: str, key_type: str,
                 on_carried: Callable[[DataFrame, int, list[int]], None], trigger: dict | None = None):
    """Start the stream of totals over the sums in ``folder``.

    ``on_carried(carried, batch_id, steps)`` receives, for each key and new step,
    ``added`` and ``carried``, the key's total before that step. A replayed
    micro-batch gives the same rows.
    """
    schema = f"{key} {key_type}, added bigint, {STEP} bigint"
    sums = spark.readStream.schema(schema).parquet(f"{folder}/sums")
    totals = sums.groupBy(key).agg(F.sum("added").alias("total"), F.max(STEP).alias(STEP))

    def process(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        last = changed.agg(F.max(STEP)).first()[0]
        if last is not None:
            # batches that came before this one are recorded by id, each with its last step
            done = [v for v in partition_values(spark, f"{folder}/carried", "batch_id") if v < batch_id]
            before = spark.read.parquet(f"{folder}/carried/batch_id={done[-1]}").first()[0] if done else -1
            new = spark.read.schema(schema).parquet(f"{folder}/sums").where(F.col(STEP).between(before + 1, last))
            since = F.sum("added").over(Window.partitionBy(key).orderBy(F.desc(STEP)))
            carried = new.withColumn("since", since).join(changed.select(key, "total"), key).select(
                key, STEP, "added", (F.col("total") - F.col("since")).alias("carried"))
            on_carried(carried, batch_id, [s for s in partition_values(spark, f"{folder}/sums", STEP) if before < s <= last])
            append_once(spark.range(1).select(F.lit(last).alias("last")).coalesce(1), f"{folder}/carried", "batch_id", batch_id)
        changed.unpersist()
    return start(totals, process, f"{folder}/totals_checkpoint", trigger, output_mode="update")
