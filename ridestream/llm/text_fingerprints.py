"""Fingerprints of texts that tell which passages two versions do not share.

A text is cut into paragraphs: its lines, and within long lines passages that end where
the last few bytes say so, so an edit changes only the passage it touches. Each
paragraph has a 64-bit digest. The fingerprint is an invertible Bloom lookup sketch:
every digest is added to three of its cells, which hold a count, an xor of digests and
an xor of their check values.

Subtracting two sketches cell by cell leaves the digests that only one text has. A cell
with one digest left gives it away; taking it out of its other cells uncovers the next
ones. If that gets stuck, there were more differences than cells can hold, and larger
sketches of both texts are compared. The likeness of two texts is the share of their
characters in paragraphs that both have.
"""

from __future__ import annotations

import struct
from base64 import b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256
from operator import sub, xor

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestream.session import run_dir
from ridestream.sources.tables import read_table

CELLS = 12  # of a fingerprint; up to about eight differing paragraphs can be read from it
GROWTH = 8  # of the next sketches after a failure
CUT_EVERY, LONGEST = 128, 512  # bytes of a passage within a line, on average and at most
MASK = (1 << 64) - 1
CUT_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)

COMPARED = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
SWEPT = f"part int, is_first boolean, text string, {COMPARED}"


def paragraphs_of(text: str) -> list[bytes]:
    """The paragraphs of a text in UTF-8; joined, they are the text."""
    data = text.encode()
    if not data:
        return []
    at = np.frombuffer(b"\n\n\n" + data, np.uint8).astype(np.uint32)
    mixed = sum(at[i:len(at) - 3 + i] * CUT_FACTORS[i] for i in range(4))
    ends = (at[3:] == 0x0A) | ((mixed >> np.uint32(12)) % np.uint32(CUT_EVERY) == 0)
    within = np.append((at[4:] & np.uint32(0xC0)) == 0x80, False)  # a character goes on after this byte
    bounds = [0, *(np.flatnonzero(ends[:-1] & ~within[:-1]) + 1).tolist(), len(data)]
    found = []
    for a, b in zip(bounds, bounds[1:]):
        while b - a > LONGEST:
            end = a + LONGEST
            while within[end - 1]:
                end += 1
            found.append(data[a:end])
            a = end
        found.append(data[a:b])
    return [p for p in found if p]


def digests_of(text: str) -> dict[int, int]:
    """Digest and length of each paragraph; a repeated one has another digest each time."""
    seen: Counter[bytes] = Counter()
    found = {}
    for paragraph in paragraphs_of(text):
        salt = seen[paragraph].to_bytes(8, "little") if paragraph in seen else b""
        seen[paragraph] += 1
        found[int.from_bytes(blake2b(paragraph, digest_size=8, salt=salt).digest(), "little")] = len(paragraph)
    return found


def _places(digest: int, third: int) -> tuple[int, int, int]:
    """One cell in each third of a sketch, by three parts of the digest."""
    return digest % third, third + (digest >> 21) % third, 2 * third + (digest >> 42) % third


def _check(digest: int) -> int:
    return (digest * 0xD6E8FEB86659FD93 & MASK) >> 32


class Sketch:
    """Cells of counts, xor-ed digests and xor-ed check values."""

    def __init__(self, digests: dict[int, int], cells: int = CELLS):
        self.counts, self.keys, self.checks = counts, keys, checks = [0] * cells, [0] * cells, [0] * cells
        third = cells // 3
        for digest in digests:
            check = _check(digest)
            for i in _places(digest, third):
                counts[i] += 1
                keys[i] ^= digest
                checks[i] ^= check

    def text(self, length: int) -> str:
        """The fingerprint: the text's length in bytes and all cells."""
        packed = b"".join(struct.pack("<HQI", c & 0xFFFF, k, x) for c, k, x in zip(self.counts, self.keys, self.checks))
        return b64encode(struct.pack("<Q", length) + packed).decode()


def differing(a: Sketch, b: Sketch) -> tuple[list[int], list[int]] | None:
    """Digests that only the text of ``a`` has and those that only the other has; None if they can't be recovered."""
    counts, keys, checks = list(map(sub, a.counts, b.counts)), list(map(xor, a.keys, b.keys)), list(map(xor, a.checks, b.checks))
    third, found = len(counts) // 3, {1: [], -1: []}
    todo = [i for i, n in enumerate(counts) if n == 1 or n == -1]
    while todo:
        i = todo.pop()
        times, digest, check = counts[i], keys[i], checks[i]
        if (times == 1 or times == -1) and check == _check(digest):
            found[times].append(digest)
            for j in _places(digest, third):
                counts[j] = left = counts[j] - times
                keys[j] ^= digest
                checks[j] ^= check
                if left == 1 or left == -1:
                    todo.append(j)
    return None if any(counts) or any(keys) else (found[1], found[-1])


class Version:
    """A text with its paragraphs and its sketches, the larger ones made when needed."""

    def __init__(self, text: str):
        self.text, self.digests = text, digests_of(text)
        self.length = sum(self.digests.values())
        self.sketches = {CELLS: Sketch(self.digests)}

    def sketch(self, cells: int) -> Sketch:
        if cells not in self.sketches:
            self.sketches[cells] = Sketch(self.digests, cells)
        return self.sketches[cells]

    @property
    def fingerprint(self) -> str:
        return self.sketches[CELLS].text(self.length)


def likeness(a: Version, b: Version) -> float:
    """Share of the bytes of both texts in paragraphs that both have; two empty texts are alike."""
    if not a.length or not b.length:
        return float(a.length == b.length)
    cells = CELLS
    while (found := differing(a.sketch(cells), b.sketch(cells))) is None:
        cells *= GROWTH
        if cells > 1000 * (len(a.digests) + len(b.digests)):  # digests of a pair that no size of sketch tells apart
            found = list(a.digests.keys() - b.digests.keys()), list(b.digests.keys() - a.digests.keys())
            break
    unlike = sum(a.digests[d] for d in found[0]) + sum(b.digests[d] for d in found[1])
    return 1 - unlike / (a.length + b.length)


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by the beginning of the following one, as many characters or all."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compared(doc_id: int | None, own: Version, following: Version) -> tuple:
    """A row of COMPARED."""
    edited = Version(edited_text(own.text, following.text))
    return (doc_id, len(own.text), sha256(edited.text.encode()).hexdigest(), own.fingerprint, edited.fingerprint,
            likeness(own, edited), likeness(own, following))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


COMPARED_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                            ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
SWEPT_ARROW = pa.schema([("part", pa.int32()), ("is_first", pa.bool_()), ("text", pa.string()), *COMPARED_ARROW])


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of a sorted part with the one after it; the part's first and last text go on to its neighbours."""
    part, before = TaskContext.get().partitionId(), None
    none = (None,) * len(COMPARED_ARROW)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            own = Version(text or "")
            if before is None:
                rows.append((part, True, own.text, *none))
            else:
                rows.append((None, None, None, *_compared(*before, own)))
            before = doc_id, own
        yield _batch(rows, SWEPT_ARROW)
    if before:
        yield _batch([(part, False, before[1].text, before[0], *none[1:])], SWEPT_ARROW)


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch([_compared(doc_id, Version(text), Version(following)) for doc_id, text, following
                      in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "following")))], COMPARED_ARROW)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """COMPARED for every row of ``docs`` (doc_id, text): its fingerprint, and how like its edited text and the next document are.

    Documents follow each other by doc_id, null first, and the last is followed by the
    first; rows that repeat a doc_id are ordered by text. A null text counts as empty.
    Texts move once, to be sorted. Only the first and the last text of each sorted part
    move again, to be compared across parts.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "text_fingerprints")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_swept, SWEPT).write.parquet(folder)
    swept = spark.read.parquet(folder)
    inner = swept.where("part IS NULL").select(*COMPARED_ARROW.names)

    edges = swept.where("part IS NOT NULL")
    parts = edges.where("is_first").select("part", "text")
    order = Window.orderBy("part")  # of one number for each part
    numbers = parts.select("part", F.lead("part").over(order).alias("next"), F.min("part").over(Window.partitionBy()).alias("least"))
    following = (numbers.select(F.col("part").alias("last_part"), F.coalesce("next", "least").alias("part"))
                 .join(parts.withColumnRenamed("text", "following"), "part").select(F.col("last_part").alias("part"), "following"))
    across = edges.where("NOT is_first").select("part", "doc_id", "text").join(following, "part")
    return inner.unionAll(across.select("doc_id", "text", "following").mapInArrow(_paired, COMPARED))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return compare_with_next(read_table(spark, data_dir, "documents"))
