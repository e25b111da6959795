"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame) -> bool:
    """True when every node is either a centre or the child of exactly one centre."""
    ends = (edges.select(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionAll(edges.select("centre", F.lit(0), F.lit(1))))
    bad = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
    return bad.isEmpty()


def _link(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step: join neighbours of a node to its smallest neighbour.

    The smallest neighbour is a combined minimum and the rest a join, so a node
    with very many neighbours is never gathered in one place.
    """
    both = edges.select(F.col("child").alias("u"), F.col("centre").alias("v"))
    if large:
        both = both.unionAll(both.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    joined = both.join(least, "u")
    moved = joined.where("v > u").select("v", "m") if large else joined.select("v", "m").unionAll(least.select("u", "m"))
    return moved.toDF("child", "centre").where("child > centre").distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(child, centre) for every node but the smallest of its component, ``centre`` being that smallest.

    ``edges`` has the node columns ``child`` and ``centre`` in any order. The
    steps alternate until only stars are left; each step is written below
    ``folder``, so lineage stays short and a lost executor costs one step.
    """
    spark = edges.sparkSession

    def written(df: DataFrame, step: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/step={step}")
        return spark.read.parquet(f"{folder}/step={step}")

    pairs = edges.select(F.greatest("child", "centre").alias("child"), F.least("child", "centre").alias("centre"))
    current, step = written(pairs.where("child > centre").distinct(), 0), 0
    while not _stars(current):
        current = written(_link(_link(current, large=True), large=False), step := step + 1)
    return current
