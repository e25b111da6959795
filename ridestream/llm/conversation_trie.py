"""Prefix tree of conversations: which beginnings they share, and how many characters sharing them saves.

Conversations are first rebuilt on common openings: conversation c takes up to five
first turns from the conversation that begins its hundred, then goes on with its own.
A running digest names every beginning, so a node of the tree is a digest and no
sequence has to be held whole.

Whole sequences collapse first: identical conversations become one weighted sequence,
led by the smallest conv_id, with a list of those that end there. Sequences that are a
beginning of another one are found by an anti-join; the others are the leaves. All
counts of a node are then sums over the weighted sequences that pass through it, so a
conversation that is copied a million times costs one path, and no step runs level by
level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.session import run_dir
from ridestream.sources.tables import read_table

BLOCK = 100  # conversations that share the opening of the first of them
OPENINGS = 6  # a conversation takes 0 to 5 turns of it
IDS_AT_ONCE = 1 << 16  # range of conv_ids whose list is put together in one place

PATHS = ("conv_id bigint, depth bigint, node binary, parent binary, before bigint, chars bigint, is_end boolean")
ROOT = hashlib.sha256().digest()[:16]


def _turns(conversations: DataFrame) -> DataFrame:
    """(block, conv_id, turn, digest, chars) of each turn; a null role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    return conversations.select((F.col("conv_id") - F.pmod("conv_id", F.lit(BLOCK))).alias("block"), "conv_id", "turn",
                                F.substring(digest, 1, 16).alias("digest"), F.length(text).cast("bigint").alias("chars"))


def _rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every beginning of every rebuilt conversation, the empty one included.

    Turns come sorted by block, conversation and turn, so the opening is met before
    all that take turns from it, and a conversation's own length does not matter.
    """
    out: list[tuple] = []
    last = None  # the newest beginning, held back until it is known whether it is a whole conversation
    block, opening, conv_id, position, taken = None, [], None, 0, 0

    def extend(digest: bytes, chars: int) -> None:
        nonlocal last
        out.append((*last, False))
        _, depth, node, _, before, own = last
        last = (conv_id, depth + 1, hashlib.sha256(node + digest).digest()[:16], node, before + own, chars)

    def flushed() -> pa.RecordBatch:
        columns = zip(*out) if out else ([] for _ in range(7))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_())
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                           names=["conv_id", "depth", "node", "parent", "before", "chars", "is_end"])
        out.clear()
        return batch

    for batch in batches:
        for own_block, own_id, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("block", "conv_id", "digest", "chars"))):
            if own_id != conv_id:
                if last:
                    out.append((*last, True))
                if own_block != block:
                    block, opening = own_block, []
                conv_id, position = own_id, 0
                taken = 0 if own_id == block else crc32(str(own_id).encode()) % OPENINGS
                last = (conv_id, 0, ROOT, None, 0, 0)
                for turn in opening[:taken]:
                    extend(*turn)
            position += 1
            if own_id == block and position < OPENINGS:
                opening.append((digest, chars))
            if position > taken:
                extend(digest, chars)
        yield flushed()
    if last:
        out.append((*last, True))
        yield flushed()


def _digests_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from parts that come sorted by node and place."""
    node, state = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if own == node:
                state.update(b",")
            else:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = own, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                         names=["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def _end_lists(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the conversations that end at each node, in ascending order.

    Ids are sorted and joined in ranges of IDS_AT_ONCE; only those texts meet in one
    task, which reads them one after the other.
    """
    parts = (ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("place"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    return (parts.repartition("node").sortWithinPartitions("node", "place").select("node", "ids")
            .mapInArrow(_digests_of_lists, "node binary, ends_sha256 string"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the rebuilt ``conversations`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; of equal turns of one conversation the
    order is fixed, but arbitrary. Repeated rows are turns of their own. Rows without a
    conv_id are left out. An empty table has no nodes, not even a root.

    conv_id names the node by its smallest member. saved_tokens is what the subtree
    saves, in characters: each node's text is needed once, not once per member.
    """
    spark, folder = conversations.sparkSession, run_dir(conversations.sparkSession, "conversation_trie")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    order = ["block", "conv_id", "turn", "digest"]
    turns = _turns(conversations.where("conv_id IS NOT NULL")).repartition("block").sortWithinPartitions(*order)
    paths = written(turns.select("block", "conv_id", "digest", "chars").mapInArrow(_rebuilt, PATHS), "paths")

    whole = paths.where("is_end")
    sequences = whole.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                          F.max(F.col("before") + F.col("chars")).alias("total"))
    continued = paths.where("parent IS NOT NULL").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # the path of one conversation for each distinct sequence
    passing = written(paths.drop("is_end").join(sequences.drop("node"), "conv_id").join(leaves, "conv_id", "left"), "passing")

    nodes = written(passing.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.max(c).alias(c) for c in ("depth", "parent", "before")),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("without_sharing")), "nodes")

    # Each node's text counts once: on the path of the conversation that names it. Such nodes are the end of that path.
    named_from = nodes.groupBy("conv_id").agg(F.min("before").alias("from"))
    once = (passing.join(named_from, "conv_id")
            .groupBy("node").agg(F.sum(F.col("total") - F.greatest("before", "from")).alias("with_sharing")))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    zero = F.lit(0).cast("bigint")
    return (nodes.join(once, "node").join(children, "node", "left").join(_end_lists(whole.select("node", "conv_id")), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
                    (F.col("without_sharing") - F.col("with_sharing")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of the conversations table."""
    return prefix_nodes(read_table(spark, data_dir, "conversations"))
