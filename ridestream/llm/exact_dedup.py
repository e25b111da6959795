"""Exact deduplication through a minimal perfect hash over known digests.

The distinct SHA-256 digests of a history of texts are split into shards. Each
shard gets a minimal perfect hash: a pilot number per small bucket of keys sends
every key to a slot of its own, and a shard of n keys has exactly n slots. A slot
holds the full digest, the document that stays and the size of its group.

A document finds its slot by two joins, on the bucket for the pilot and on the
slot number for the record. Any digest lands in some slot, so the bytes of the
digest decide: equal bytes mark a repeat, all others are not in the history and
are grouped among themselves.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.session import run_dir
from ridestream.sources.tables import read_table

SHARD_KEYS = 100_000
BUCKETS = 25_000  # per shard; about four keys each
MAX_PILOT = 1 << 26
PILOTS_AT_ONCE = 2048

INDEX_SCHEMA = ("shard int, bucket int, pilot bigint, slots bigint, slot bigint, "
                "digest binary, keep_id bigint, group_size bigint")

# Multipliers of the XXH64 hash function.
XXH_PRIMES = np.array([11400714785074694791, 14029467366897019727, 1609587929392839161,
                       9650029242287828579, 2870177450012600261], dtype=np.uint64)


def digests_of(docs: DataFrame) -> DataFrame:
    """(doc_id, digest) of each document; a null text counts as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("digest"))


def _key(digest: Column) -> Column:
    return F.xxhash64(digest)


def _bucket(digest: Column) -> Column:
    # the label comes first: digests whose keys are equal must not share their bucket too
    return F.pmod(F.xxhash64(F.lit("bucket"), digest), F.lit(BUCKETS)).cast("int")


def _shard(digest: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("shard"), digest), F.lit(shards)).cast("int")


def _slot(digest: Column, pilot: Column, slots: Column) -> Column:
    """A pilot below zero names a slot directly; any other one is hashed with the key."""
    return F.when(pilot < 0, -pilot - 1).otherwise(F.pmod(F.xxhash64(_key(digest), pilot), slots))


def _xxh64(value: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """XXH64 of 8-byte integers, as Spark's ``xxhash64`` folds one column into the hash so far."""
    p1, p2, p3, p4, p5 = XXH_PRIMES
    turn = lambda x, n: (x << np.uint64(n)) | (x >> np.uint64(64 - n))
    h = (seed + p5 + np.uint64(8)) ^ (turn(value * p2, 31) * p1)
    h = turn(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def place(keys: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pilot and slot of every key of one shard, so that n keys fill n slots.

    The largest buckets choose first, each the smallest pilot that sends all of
    its keys to free slots. Buckets of one key then take the slots that are left.
    """
    n = len(keys)
    pilots, slots, free = np.zeros(n, np.int64), np.zeros(n, np.int64), np.ones(n, bool)
    seeds = _xxh64(keys.astype(np.int64).view(np.uint64), np.uint64(42))
    order = np.argsort(buckets, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
    members.sort(key=len, reverse=True)
    alone = [m[0] for m in members if len(m) == 1]
    for m in (m for m in members if len(m) > 1):
        for first in range(0, MAX_PILOT, PILOTS_AT_ONCE):
            tried = np.arange(first, first + PILOTS_AT_ONCE, dtype=np.uint64)
            at = np.sort((_xxh64(tried[:, None], seeds[m][None, :]).view(np.int64)) % n, axis=1)
            fits = free[at].all(axis=1) & (np.diff(at, axis=1) > 0).all(axis=1)
            if fits.any():
                pilots[m] = first + int(fits.argmax())
                slots[m] = _xxh64(np.full(len(m), pilots[m[0]], np.uint64), seeds[m]).view(np.int64) % n
                free[slots[m]] = False
                break
        else:
            raise ValueError("two keys of a bucket have equal hashes")
    slots[alone] = np.flatnonzero(free)
    pilots[alone] = -slots[alone] - 1
    return pilots, slots


def _index_shard(known: pd.DataFrame) -> pd.DataFrame:
    with np.errstate(over="ignore"):
        known["pilot"], known["slot"] = place(known["key"].to_numpy(), known["bucket"].to_numpy())
    known["slots"] = len(known)
    return known[["shard", "bucket", "pilot", "slots", "slot", "digest", "keep_id", "group_size"]]


def build_index(digests: DataFrame, folder: str, min_copies: int = 1) -> DataFrame:
    """Write and read back the index of the distinct digests that occur ``min_copies`` times or more.

    The document with the largest ``doc_id`` stays for each digest. Repeats are
    combined before the shuffle, and a shard holds about SHARD_KEYS distinct keys
    whatever the number of their copies.
    """
    spark = digests.sparkSession
    known = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    known.where(F.col("group_size") >= min_copies).write.mode("overwrite").parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    shards = -(-known.count() // SHARD_KEYS) or 1
    (known.withColumns({"shard": _shard(F.col("digest"), shards), "bucket": _bucket(F.col("digest")),
                        "key": _key(F.col("digest"))})
     .groupBy("shard").applyInPandas(_index_shard, INDEX_SCHEMA)
     .write.mode("overwrite").parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index").withColumn("shards", F.lit(shards))


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``digests`` with ``keep_id`` and ``group_size`` of the equal digest in the index, else null."""
    shards = index.select("shards").first()
    at = digests.withColumns({"shard": _shard(F.col("digest"), shards[0] if shards else 1),
                              "bucket": _bucket(F.col("digest"))})
    pilots = index.select("shard", "bucket", "pilot", "slots").distinct()
    at = at.join(pilots, ["shard", "bucket"], "left").withColumn(
        "slot", _slot(F.col("digest"), F.col("pilot"), F.col("slots")))
    slots = index.select("shard", "slot", F.col("digest").alias("held"), "keep_id", "group_size")
    equal = F.col("digest") == F.col("held")
    return at.join(slots, ["shard", "slot"], "left").select(
        *digests.columns, *(F.when(equal, F.col(c)).alias(c) for c in ("keep_id", "group_size")))


def remove_repeats(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """(doc_id, digest, keep_id, group_size, kept) of every row of ``docs``.

    ``history`` has earlier documents (doc_id, text); documents that repeat one of
    them are dropped in favour of the history's largest doc_id. Without it, the
    digests that occur more than once in ``docs`` are the history, and the row
    with the largest doc_id of each text stays.

    Null and empty texts are equal to each other. Rows that repeat a doc_id with
    its text count as copies and share its verdict. Group sizes count the history
    for repeats of it, and the rows of ``docs`` for all others.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "exact_dedup")
    digests_of(docs).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    index = (build_index(digests, folder, min_copies=2) if history is None
             else build_index(digests_of(history), folder))
    found = look_up(digests, index)
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    repeats = found.where(F.col("group_size").isNotNull()).withColumn("kept", stays if history is None else F.lit(False))
    new = found.where(F.col("group_size").isNull()).select("doc_id", "digest")
    groups = new.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return repeats.unionByName(new.join(groups, "digest").withColumn("kept", stays))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text no row with a larger doc_id repeats.

    Rows are told apart by doc_id: one that occurs twice with the same doc_id stays
    twice, and rows without a doc_id are dropped.
    """
    kept = remove_repeats(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document of the table, with the size of its group."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
