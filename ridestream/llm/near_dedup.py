"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each distinct shingle set is reduced to MINIMA minima. Bands of ROWS minima name
the buckets in which sets meet; only the low BITS bits of each minimum are kept,
packed into 64-bit words. In a bucket, bit counts of two packed signatures give
their share of equal low bits, and from it, corrected for chance hits, the
similarity. Sets that look similar enough are candidates.

Pairs are never written out. A bucket returns each set with the smallest one that
it reaches through candidates, so it returns fewer rows than it has sets. The
components of these links gather every set with all its candidates, once; there
the full sets decide the links, and again only a spanning star is returned.
Groups over BLOCK sets are compared block by block, each pair of blocks a unit of
work of its own, so no group has to fit in one task.

A pair of similarity s shares a bucket with probability 1 - (1 - s**4)**32: all
but 5 in 10**8 pairs at 0.8. The estimate's standard error there is 0.04, four
times less than its distance to MIN_ESTIMATE.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.llm.components import components
from ridestream.llm.shingles import mix, shingle_sets
from ridestream.session import run_dir
from ridestream.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
MINIMA, ROWS, BITS = 128, 4, 2
MIN_ESTIMATE = 0.6
BLOCK = 1000
MAX_BROADCAST_ROWS = 1_000_000  # of 24 bytes; with more candidates, texts are joined to them by a shuffle

_random = np.random.Generator(np.random.PCG64(20240301))
FACTORS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
TERMS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
LOW_BITS = np.uint64(0x5555555555555555)  # the lower bit of each pair of bits

FEATURES = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, signature binary"


def _minima(found: np.ndarray) -> np.ndarray:
    h = (found >> np.uint64(32)).astype(np.uint32)
    parts = [(h[i:i + 2048, None] * FACTORS + TERMS).min(axis=0) for i in range(0, len(h), 2048)]
    return np.min(parts, axis=0)


def _packed(minima: np.ndarray) -> np.ndarray:
    """The low two bits of all minima, 32 to a word."""
    low = (minima & np.uint32(3)).astype(np.uint64).reshape(len(minima), -1, 32)
    return (low << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)


def _features(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            sizes, sums, minima = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64), np.zeros((n, MINIMA), np.uint32)
            for i, found in enumerate(shingle_sets(batch.column("text"), width)):
                if len(found):
                    sizes[i], minima[i] = len(found), _minima(found)
                    sums[i] = found.sum(), mix(found).sum()
            bands = minima.reshape(n, -1, ROWS).astype(np.uint64)
            number = np.arange(MINIMA // ROWS, dtype=np.uint64)
            keys = mix(mix((bands[:, :, 0] << np.uint64(32)) | bands[:, :, 1]) + number
                       + ((bands[:, :, 2] << np.uint64(32)) | bands[:, :, 3]))
            offsets = np.arange(0, (n + 1) * len(number), len(number), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes), pa.array(sums[:, 0].view(np.int64) if n else [], pa.int64()),
                pa.array(np.ascontiguousarray(sums[:, 1]).view(np.int64), pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
                pa.array([row.tobytes() for row in _packed(minima)], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return run


def _in_groups(batches: Iterator[pa.RecordBatch], compare: Callable) -> Iterator[pa.RecordBatch]:
    """Call ``compare(doc_ids, sides, values)`` for each run of rows with equal (key, i, j).

    Rows come sorted by these columns. Small groups share a batch, and a group may
    go on in the next one. The (child, centre) links found are yielded.
    """
    held: list[pa.RecordBatch] = []

    def compared(rows: pa.Table) -> pa.RecordBatch:
        key, i, j = (rows.column(c).to_numpy() for c in ("key", "i", "j"))
        side, ids, values = rows.column("side").to_numpy(), rows.column("doc_id").to_numpy(), rows.column("value").combine_chunks()
        values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
        cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)) + 1
        links = [compare(ids[a:b], side[a:b], values[a:b]) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(key)])
                 if b - a > 1]
        child, centre = (np.concatenate([x[k] for x in links]) if links else np.zeros(0, np.int64) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(child, pa.int64()), pa.array(centre, pa.int64())], names=["child", "centre"])

    last = lambda b: tuple(b.column(c)[len(b) - 1].as_py() for c in ("key", "i", "j"))
    first = lambda b: tuple(b.column(c)[0].as_py() for c in ("key", "i", "j"))
    for batch in batches:
        if not len(batch):
            continue
        if held and last(held[-1]) != first(batch):
            yield compared(pa.Table.from_batches(held))
            held = []
        key = np.stack([batch.column(c).to_numpy() for c in ("key", "i", "j")])
        cut = int(np.flatnonzero((key != key[:, -1:]).any(axis=0))[-1:].sum() + 1) if (key != key[:, -1:]).any() else 0
        if cut:
            yield compared(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield compared(pa.Table.from_batches(held))


def _smallest_reached(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(child, centre) stars of the components of a boolean matrix of links."""
    label = np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    linked, ids = linked[np.ix_(order, order)], ids[order]
    todo = np.ones(len(ids), bool)
    for start in range(len(ids)):
        if todo[start]:
            reached = np.zeros(len(ids), bool)
            reached[start] = True
            new = reached
            while new.any():
                new = linked[new].any(axis=0) & ~reached
                reached = reached | new
            label[reached], todo[reached] = start, False
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def _similar_signatures(ids: np.ndarray, side: np.ndarray, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Candidates: pairs whose bit counts, corrected for chance hits, reach MIN_ESTIMATE."""
    words = np.frombuffer(b"".join(values.to_pylist()), np.uint64).reshape(len(ids), -1)
    unlike = np.zeros((len(ids), len(ids)), np.uint16)
    for w in words.T:
        x = w[:, None] ^ w[None, :]
        unlike += np.bitwise_count((x | (x >> np.uint64(1))) & LOW_BITS)
    chance = 0.5 ** BITS
    return _smallest_reached(ids, (1 - unlike / MINIMA - chance) / (1 - chance) >= MIN_ESTIMATE)


def _similar_sets(width: int) -> Callable:
    """Links: pairs whose full sets share SIMILAR_PERCENT of their union or more."""
    def run(ids: np.ndarray, side: np.ndarray, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sets = list(shingle_sets(values, width))
        sizes = np.array([len(s) for s in sets])
        if len(sets) == 2:
            common = np.array([[sizes[0], n := len(np.intersect1d(*sets, assume_unique=True))], [n, sizes[1]]])
        else:
            _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            owner, shared = np.repeat(np.arange(len(sets)), sizes), times[at] > 1
            column = (np.cumsum(times > 1) - 1)[at[shared]]
            owner, order = owner[shared], np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            common = np.zeros((len(sets), len(sets)), np.float32)
            for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
                a, b = np.searchsorted(column, (start, start + 2048))
                has = np.zeros((len(sets), 2048), np.float32)
                has[owner[a:b], column[a:b] - start] = 1
                common += has @ has.T
        return _smallest_reached(ids, 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - common))

    return run


def _compared(members: DataFrame, compare: Callable) -> DataFrame:
    """Links (child, centre) found by ``compare`` among ``members`` (key, size, doc_id, value) of equal key.

    A group of more than BLOCK members is split into blocks by doc_id, and each
    member goes to every pair of blocks that has its own.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    others = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = (members.withColumns({"own": own, "other": others})
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     (F.col("own") > F.col("other")).cast("int").alias("side"), "doc_id", "value"))
    return (dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(lambda batches: _in_groups(batches, compare), "child bigint, centre bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets share 80% of their union or
    more; a component is what such links connect, named by its smallest doc_id,
    the document that stays. Null, empty and blank texts have no shingles and are
    linked with nothing. Rows that repeat a doc_id share its verdict.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near_dedup")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    features = written(docs.select("doc_id", "text").mapInArrow(_features(shingle_words), FEATURES), "features")
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = features.where("n_shingles > 0")
    classes = written(filled.groupBy(same_set).agg(F.min("doc_id").alias("first_id")), "classes")

    one_each = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    met = one_each.select("doc_id", F.explode("bands").alias("key"))
    buckets = met.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = met.join(buckets, "key").join(one_each.select("doc_id", F.col("signature").alias("value")), "doc_id")
    candidates = components(_compared(met, _similar_signatures), f"{folder}/candidates")

    groups = candidates.unionAll(candidates.select("centre", "centre").distinct()).toDF("doc_id", "key")
    sizes = groups.groupBy("key").agg(F.count("*").alias("size"))
    texts = docs.select("doc_id", F.col("text").alias("value"))
    grouped = groups.join(sizes, "key")
    if groups.count() <= MAX_BROADCAST_ROWS:
        grouped = F.broadcast(grouped)  # so that only the texts of candidates move
    links = components(_compared(texts.join(grouped, "doc_id"), _similar_sets(shingle_words)),
                       f"{folder}/links")

    named = classes.join(links, classes["first_id"] == links["child"], "left").select(
        *same_set, F.coalesce("centre", "first_id").alias("component_id"))
    found = features.select("doc_id", *same_set).join(named, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that no document with a smaller doc_id nearly repeats.

    Rows are told apart by doc_id: one that occurs twice with the same doc_id stays
    twice, and rows without a doc_id are dropped.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def four_word_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table on runs of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
