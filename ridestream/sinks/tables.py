"""Result tables: replaced tables, per-batch partitions and keyed tables merged once per increment.

A replaced table is a plain Parquet folder. Without a transactional table format on
the class path, a keyed table is a folder of immutable snapshots, ``v=<seq>-<increment>~<attempt>``, each complete once
its ``_SUCCESS`` marker exists; readers take the newest complete one and nothing
is ever deleted. A write that was interrupted leaves an incomplete snapshot,
which no one reads, and its retry writes another attempt. A merge reads the
newest snapshot, combines it with the increment by key in one shuffle join,
and writes the next one. The increment id is part of the snapshot name, so
merging an increment that is already in the table is a no-op: replayed
micro-batches and reruns change nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the content of the table at ``path`` with ``df`` and return it read back.

    The table is plain Parquet, so any reader of ``path`` sees the current rows
    alone. What was there before is kept beside it as ``<path>.replaced-<id>``,
    for the owner to delete. An interrupted run leaves the old table in place or,
    between the two renames, no table; running again completes it.
    """
    spark, path, run = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    df.write.parquet(f"{path}.new-{run}")
    fs, table, jvm = _fs(spark, path)
    if fs.exists(table):
        _rename(fs, table, jvm.org.apache.hadoop.fs.Path(f"{path}.replaced-{run}"))
    _rename(fs, jvm.org.apache.hadoop.fs.Path(f"{path}.new-{run}"), table)
    return spark.read.schema(df.schema).parquet(path)


def _rename(fs, old, new) -> None:
    if not fs.rename(old, new):
        raise OSError(f"could not rename {old} to {new}")


def append_partition(df: DataFrame, path: str, column: str, value: int | str) -> None:
    """Write ``df`` as partition ``column=value`` of the table, replacing that partition only."""
    (df.withColumn(column, F.lit(value))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def append_once(df: DataFrame, path: str, column: str, value: int | str) -> bool:
    """Add ``df`` as partition ``column=value`` of the table; return False when the partition is there already.

    The partition appears whole, by a rename, and never changes, so a stream that
    reads the table sees each of its rows once, also when a micro-batch that writes
    it is replayed.
    """
    fs, target, jvm = _fs(df.sparkSession, f"{path.rstrip('/')}/{column}={value}")
    if fs.exists(target):
        return False
    staged = f"{path.rstrip('/')}/_new-{uuid.uuid4().hex}"  # readers pass over names that begin so
    df.write.parquet(staged)
    _rename(fs, jvm.org.apache.hadoop.fs.Path(staged), target)
    return True


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """The values of a numeric partition column that the table has, ascending."""
    fs, hpath, _ = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{column}="))


def read_appended(spark: SparkSession, path: str, schema, partition: str = "batch_id") -> DataFrame:
    """Read a table written by ``append_partition`` without its partition column.

    A table that never received a row reads as empty with ``schema``.
    """
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.drop(partition) if partition and partition in df.columns else df


def read_latest(spark: SparkSession, path: str, key: Sequence[str], schema: str, partition: str = "batch_id") -> DataFrame:
    """The newest row of each key in a table to which each micro-batch appends its changed rows.

    Writing follows what has changed, not the size of the table. A replayed
    micro-batch replaces its own partition, so it changes nothing.
    """
    changes = read_appended(spark, path, f"{schema}, {partition} bigint", partition="")
    values = [c for c in changes.columns if c not in (*key, partition)]
    newest = F.max_by(F.struct(*values), partition).alias("newest")
    return changes.groupBy(*key).agg(newest).select(*key, *(F.col(f"newest.{c}").alias(c) for c in values))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


_SNAPSHOT = re.compile(r"^v=(\d{10})-([^~]+)(?:~.+)?$")


class KeyedTable:
    """A table with one row per key, changed only through idempotent merges."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: str | StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def _snapshots(self) -> list[tuple[int, str, str]]:
        fs, hpath, jvm = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            m = _SNAPSHOT.match(name)
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(m.group(1)), m.group(2), f"{self.path}/{name}"))
        return sorted(found)

    def increments(self) -> list[str]:
        """Ids of the increments in the table, oldest first."""
        return [increment for _, increment, _ in self._snapshots()]

    def _attempt(self, seq: int, increment: str) -> str:
        return f"{self.path}/v={seq:010d}-{increment}~{uuid.uuid4().hex[:12]}"

    def _load(self, path: str | None) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self) -> DataFrame:
        """The newest complete snapshot."""
        snaps = self._snapshots()
        return self._load(snaps[-1][2] if snaps else None)

    def read_before(self, increment: str) -> DataFrame:
        """The table as it was before ``increment`` was merged (the newest one if it was not)."""
        snaps = self._snapshots()
        for i, (_, inc, _) in enumerate(snaps):
            if inc == increment:
                return self._load(snaps[i - 1][2] if i > 0 else None)
        return self._load(snaps[-1][2] if snaps else None)

    def write_snapshot(self, rows: DataFrame, increment: str) -> bool:
        """Replace the whole table with ``rows``; return False when ``increment`` was already written."""
        self._check(increment)
        snaps = self._snapshots()
        if any(inc == increment for _, inc, _ in snaps):
            return False
        seq = snaps[-1][0] + 1 if snaps else 0
        columns = self.schema.fieldNames() if hasattr(self.schema, "fieldNames") else \
            self.spark.createDataFrame([], self.schema).columns
        rows.select(*columns).write.mode("errorifexists").parquet(self._attempt(seq, increment))
        return True

    @staticmethod
    def _check(increment: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.:-]+", increment):
            raise ValueError(f"increment id {increment!r} must be a plain token")

    def merge(self, increment_rows: DataFrame, increment: str, combine: str = "replace") -> bool:
        """Merge rows into the table by key; return False when ``increment`` was already merged.

        ``combine`` is ``replace`` (the increment's row wins) or ``add`` (value
        columns are added, missing sides count as 0).
        """
        self._check(increment)
        snaps = self._snapshots()
        if any(inc == increment for _, inc, _ in snaps):
            return False
        seq = snaps[-1][0] + 1 if snaps else 0
        current = self.read()
        values = [c for c in current.columns if c not in self.key]
        old = current.select(*self.key, *[F.col(c).alias(f"_old_{c}") for c in values])
        new = increment_rows.select(*self.key, *[F.col(c).alias(f"_new_{c}") for c in values])
        joined = old.join(new, self.key, "full_outer")
        if combine == "replace":
            merged = [F.when(F.col(f"_new_{c}").isNotNull() | F.col("_in_new"), F.col(f"_new_{c}"))
                      .otherwise(F.col(f"_old_{c}")).alias(c) for c in values]
            joined = old.join(new.withColumn("_in_new", F.lit(True)), self.key, "full_outer") \
                .withColumn("_in_new", F.coalesce(F.col("_in_new"), F.lit(False)))
        elif combine == "add":
            merged = [(F.coalesce(F.col(f"_old_{c}"), F.lit(0)) + F.coalesce(F.col(f"_new_{c}"), F.lit(0)))
                      .cast(current.schema[c].dataType).alias(c) for c in values]
        else:
            raise ValueError(combine)
        out = joined.select(*self.key, *merged)
        out.write.mode("errorifexists").parquet(self._attempt(seq, increment))
        return True
