"""Best-fit packing of documents into training sequences of fixed size.

A sequence (bin) never holds two pieces from one source or from one cluster of
duplicates. Each bin carries a bitmap of its sources and one of its clusters, and
open bins are kept in the order of the room left. A piece takes the tightest bin
with enough room; while that bin conflicts, the search moves to its successor.
When none fits, a new bin is opened.

Documents are dealt by a hash of doc_id to shards of about SHARD_DOCS documents.
Shards are packed independently from lengths and keys alone; texts stay where
they are, and the result says which span of each belongs where.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.llm.near_dedup import near_duplicates
from ridestream.sources.tables import read_table

CAPACITY = 8192  # bytes of UTF-8, which bound the tokens of any byte-level vocabulary
SHARD_DOCS = 5_000
BIN_IDS = 1 << 32  # per shard

PLAN_SCHEMA = "bin_id bigint, offset int, doc_id bigint, piece int, start bigint, length int"


def _bits(keys: pd.Series) -> list[int]:
    """One bit per distinct key; a null key has none and conflicts with nothing."""
    return [1 << int(c) if c >= 0 else 0 for c in pd.factorize(keys)[0]]


def pack(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each piece, taken from the longest to the shortest, ties in the given order.

    ``sources`` and ``clusters`` are bitmaps; two pieces conflict if either pair
    has a common bit.
    """
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    held: list[tuple[int, int]] = []  # bitmaps of each bin
    rooms: list[tuple[int, int]] = []  # (room left, bin), ascending
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length, source, cluster = lengths[i], sources[i], clusters[i]
        at = bisect_left(rooms, (length, 0))
        while at < len(rooms) and (held[rooms[at][1]][0] & source or held[rooms[at][1]][1] & cluster):
            at += 1
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            room, b = capacity, len(held)
            held.append((0, 0))
        placed[i] = b, capacity - room
        held[b] = held[b][0] | source, held[b][1] | cluster
        if room > length:
            insort(rooms, (room - length, b))
    return placed


def _pack_shard(capacity: int):
    def run(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["doc_id", "length"], kind="stable")
        whole = np.maximum(docs["length"].to_numpy() - 1, 0) // capacity  # pieces that fill a bin each
        row = np.repeat(np.arange(len(docs)), whole + 1)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(whole + 1) - whole - 1, whole + 1)
        start = piece * capacity
        length = np.minimum(capacity, docs["length"].to_numpy()[row] - start)
        sources = _bits(docs["source"])
        clusters = [same | near << len(docs) for same, near in zip(_bits(docs["same_text"]), _bits(docs["cluster"]))]
        placed = pack(length.tolist(), [sources[r] for r in row], [clusters[r] for r in row], capacity)
        bins, offsets = np.array(placed, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"bin_id": bins + key[0] * BIN_IDS, "offset": offsets, "doc_id": docs["doc_id"].array[row],
                             "piece": piece, "start": start, "length": length})

    return run


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, clusters: DataFrame | None = None) -> DataFrame:
    """Where each part of each document goes: (bin_id, offset, doc_id, piece, start, length).

    Spans count bytes of the UTF-8 text. A text longer than ``capacity`` is cut
    into pieces of that size and a last one, which all go to different bins. Null
    and empty texts get one piece of length 0. Documents without a source conflict
    by cluster only. Texts that differ in case or white space alone are one
    cluster; ``clusters`` (doc_id, cluster) names further ones, such as those of
    near duplicates. Repeated rows are packed as often as they occur.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select(
        "doc_id", "source", F.octet_length(text).cast("bigint").alias("length"),
        F.when(F.octet_length(text) > 0, F.xxhash64(F.regexp_replace(F.lower(text), r"\s+", " "))).alias("same_text"))
    if clusters is None:
        measured = measured.withColumn("cluster", F.lit(None).cast("bigint"))
    else:  # joined to lengths and keys, so that no text moves
        measured = measured.join(clusters.groupBy("doc_id").agg(F.min("cluster").alias("cluster")), "doc_id", "left")
    shards = -(-docs.count() // SHARD_DOCS) or 1
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")
    return measured.groupBy(shard).applyInPandas(_pack_shard(capacity), PLAN_SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packing plan of the documents table, near duplicates in different sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, clusters=near_duplicates(docs).select("doc_id", F.col("component_id").alias("cluster")))
