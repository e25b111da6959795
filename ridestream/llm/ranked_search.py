"""Ranked lexical search: a block of items against all documents by dense matrix products.

Texts are reduced to the terms that the items use. A tile of documents then becomes a
dense matrix of term impacts, and a tile of the items' vocabulary one of term weights;
their product adds up the scores of all items at once. Both hold whole numbers in
float64, and weights are split so that no sum reaches 2**53: products are exact, and
equal scores are equal. Every task keeps the best documents of each item in order of
score and doc_id, so ties are settled the same way wherever tiles are cut.

Items are searched in blocks of bounded size; each block is one pass over the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestream.session import run_dir
from ridestream.sources.tables import read_table

TOP = 20
BLOCK_ITEMS, BLOCK_CHARS = 256, 1 << 18  # of items that are searched in one pass
DOCUMENT_TILE, TERM_TILE = 2048, 2048
MAX_IMPACT = 1_000_000  # of one term in one document
MAX_WEIGHTS = ((1 << 53) - 1) // MAX_IMPACT  # sum of an item's weights in one product

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

FOUND = "item bigint, item_id bigint, doc_id bigint, score bigint"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; a null text has none."""
    return text.translate(TERM_BYTES).split() if text else []


def _counted(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number of terms of each document, and how often it has those of ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, offsets, terms, times = [], [0], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words = terms_of(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.extend(found.keys())
                times.extend(found.values())
                offsets.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists],
                                             names=["doc_id", "n", "terms", "times"])

    return run


def exact_layers(weights: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split a vector of whole numbers into vectors that each sum to ``limit`` or less and add up to it."""
    reached = np.concatenate(([0], np.cumsum(weights)))
    return [np.diff(np.clip(reached, low, low + limit)) for low in range(0, int(reached[-1]), limit)]


def _best(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The TOP rows of each item by falling score, then rising doc_id."""
    order = np.lexsort((doc_id, -score, item))
    item = item[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < TOP
    return item[keep], score[order][keep], doc_id[order][keep]


def _scored(queries: list[tuple[int, int | None, dict[int, int]]], n_terms: int, documents: int,
            all_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best documents of each query (number, item_id, weight by term) among those of a task."""
    layers = []  # rows of the weight matrix: query, terms, weights
    for q, (_, _, weights) in enumerate(queries):
        terms = np.array(sorted(weights), np.int64)
        for part in exact_layers(np.array([weights[t] for t in terms.tolist()], np.int64), MAX_WEIGHTS):
            layers.append((q, terms[part > 0], part[part > 0]))
    row_query = np.array([q for q, _, _ in layers], np.int64)
    row = np.repeat(np.arange(len(layers)), [len(t) for _, t, _ in layers])
    term = np.concatenate([t for _, t, _ in layers]) if layers else np.zeros(0, np.int64)
    weight = np.concatenate([w for _, _, w in layers]) if layers else np.zeros(0, np.int64)
    order = np.argsort(term, kind="stable")
    row, term, weight = row[order], term[order], weight[order]

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        """Of all queries (rows) for the documents of a tile."""
        lengths = np.array([100 - 25 + 25 * n * documents // all_terms for n in batch.column("n").to_pylist()], np.int64)
        lists = batch.column("terms")
        owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        has, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
        impact = 1_000_000_000 * times // (1000 * times + 12 * lengths[owner])
        by_term = np.argsort(has, kind="stable")
        owner, has, impact = owner[by_term], has[by_term], impact[by_term]
        total = np.zeros((len(queries), len(batch)), np.int64)
        for start in range(0, n_terms, TERM_TILE):
            a, b = np.searchsorted(has, (start, start + TERM_TILE))
            c, d = np.searchsorted(term, (start, start + TERM_TILE))
            if a < b and c < d:
                impacts, weights = np.zeros((TERM_TILE, len(batch))), np.zeros((len(layers), TERM_TILE))
                impacts[has[a:b] - start, owner[a:b]] = impact[a:b]
                weights[row[c:d], term[c:d] - start] = weight[c:d]
                np.add.at(total, row_query, (weights @ impacts).astype(np.int64))
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(queries), np.int64)  # score that a document needs to be among an item's best so far
        for batch in batches:
            for start in range(0, len(batch), DOCUMENT_TILE):
                tile = pa.RecordBatch.from_struct_array(pa.concat_arrays([batch.slice(start, DOCUMENT_TILE).to_struct_array()]))
                found = scores(tile)
                item, at = np.nonzero(found >= least[:, None])
                ids = tile.column("doc_id").to_numpy()
                best = _best(*(np.concatenate(x) for x in zip(best, (item, found[item, at], ids[at]))))
                full, places = np.bincount(best[0], minlength=len(queries)) >= TOP, np.searchsorted(best[0], np.arange(len(queries)))
                least[full] = best[1][places[full] + TOP - 1]
        item, score, doc_id = best
        numbers, names = ([queries[i][k] for i in item.tolist()] for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(names, pa.int64()), pa.array(doc_id), pa.array(score)],
                                         names=["item", "item_id", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, items: list[tuple[int, int | None, str | None]], folder: str) -> DataFrame:
    """FOUND rows of every task for a block of items (number, item_id, text)."""
    spark = docs.sparkSession
    used = [(number, item_id, Counter(terms_of((text or "").encode()))) for number, item_id, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(counts for _, _, counts in used))))}
    docs.select("doc_id", "text").mapInArrow(
        _counted(vocabulary), "doc_id bigint, n bigint, terms array<int>, times array<int>").write.parquet(folder)
    counted = spark.read.parquet(folder)
    documents, all_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not documents or not vocabulary:
        return spark.createDataFrame([], FOUND)
    holding = {r.term: r.documents for r in counted.select(F.explode("terms").alias("term")).groupBy("term")
               .agg(F.count("*").alias("documents")).collect()}  # one row for each term of the block at most
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]
    queries = [(number, item_id, {vocabulary[t]: times * weight[vocabulary[t]] for t, times in counts.items()})
               for number, item_id, counts in used]
    ranked = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    return ranked.mapInArrow(_scored(queries, len(vocabulary), documents, all_terms), FOUND)


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): the TOP documents of each item with a score above 0.

    ``docs`` has (doc_id, text), ``items`` (item_id, text). Ranks go from 1 by falling
    score, equal scores by rising doc_id. Items without terms, or whose terms no
    document has, get no rows. Rows of ``items`` that repeat an id and its text are one
    item; with another text, they are an item of their own. Rows of ``docs`` that
    repeat a doc_id are documents of their own; those without a doc_id count in the
    statistics, but cannot be named in a ranking.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "ranked_search")
    items = items.select("item_id", "text").distinct()
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for b in range(blocks):
        rows = items.where(block == b).collect()
        found.append(_search_block(docs, [(i * blocks + b, *row) for i, row in enumerate(rows)], f"{folder}/block={b}"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (reduce(DataFrame.unionAll, found).withColumn("rank", rank).where(F.col("rank") <= TOP)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
