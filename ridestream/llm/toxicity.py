"""Toxicity scores that see through leetspeak, spaced-out and stretched words.

Disguised writing is taken as a noisy channel. Each disguised word or run of
letters written apart is a lattice of characters: a digit or sign may stand for a
letter or for nothing, a repeated letter for one, and a space or sign may also part
two words. The Viterbi path under a trigram character model, counted over all
documents, and the frequencies of words in labelled ones is what was meant. Plain
words have a single path, themselves.

Restored words are weighed by a lexicon of word beginnings that labelled toxic
documents have more often than others, and a logistic model turns a document's
weights into a score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.sources.tables import read_table

MAX_TRAINING_DOCS = 20_000  # labelled rows that the classifier is fitted on, at most
FOLDS = 5  # rows whose crc32(doc_id) is 0 modulo FOLDS are held out
MIN_TOXIC_DOCS = 8  # with a word beginning, for it to enter the lexicon
MIN_WEIGHT = 1.0
STEM_LENGTHS = range(3, 11)
MEMO_WORDS = 200_000

# Letters that digits and signs stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i"}
LETTER_COST, NOTHING_COST, REPEAT_COST = 1.0, 4.0, 0.5
CLASSES = 28  # of the character model: outside a word, a to z, any other letter

EDGE = ".,;:!?\"'()[]{}«»“”‘’…¿¡"
DECORATION = re.compile(r"([^\w\s])\1{2,}$|^([^\w\s])\2{2,}")
SPACED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
STRETCHED = re.compile(r"(.)\1\1")
WORD = re.compile(r"[^\W\d_]+")

_BYTE_CLASS = np.zeros(256, np.int32)
for _letter in range(26):
    _BYTE_CLASS[[ord("a") + _letter, ord("A") + _letter]] = _letter + 1
_BYTE_CLASS[0xC0:] = CLASSES - 1  # first byte of a character beyond ASCII; its later bytes are left out


def _class(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else CLASSES - 1 if c.isalpha() else 0


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES ** 3, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            data = np.frombuffer(b"  " + (text.as_py() or "").encode() + b"  ", np.uint8)
            c = _BYTE_CLASS[data[(data < 0x80) | (data >= 0xC0)]]
            total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["gram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each character class after the two before it, over all documents.

    Tasks send one count per trigram of classes, at most CLASSES cubed.
    """
    counts = np.full(CLASSES ** 3, 0.1)
    grams = docs.select("text").mapInArrow(_trigrams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n"))
    for gram, n in grams.collect():
        counts[gram] += n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


@dataclass
class Restorer:
    """Decodes disguised words under the character model ``model`` and the costs of ``known`` words."""

    model: np.ndarray
    known: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._beginnings = {word[:n] for word in self.known for n in range(len(word) + 1)} | {""}

    def decode(self, written: str) -> list[str]:
        """The most likely words behind ``written`` (lower case).

        A path is (cost, cost at the start of its last word, letters), the letters
        linked from last to first. Paths meet when they agree in the last two
        letters and in the last word, as far as that begins a known one.
        """
        def ended(a: int, b: int, word: str | None, cost: float, start: float) -> float:
            cost -= self.model[a, b, 0]
            return min(cost, start + self.known[word]) if word in self.known else cost

        paths: dict[tuple, tuple] = {(0, 0, ""): (0.0, 0.0, None)}
        apart = SPACED.fullmatch(written) is not None
        repeats = not apart or STRETCHED.search("".join(written.split())) is not None
        before = ""
        for c in written:
            space = c.isspace()
            if c.isalpha():
                options = [(c, 0.0)] + [("", REPEAT_COST)] * (repeats and c == before)
            else:
                nothing = NOTHING_COST if c in LEET else 0.0
                options = [("", nothing)] + [(x, LETTER_COST) for x in LEET.get(c, "")]
                if not c.isalnum():
                    options.append((" ", nothing))
            reached: dict[tuple, tuple] = {}
            for (a, b, word), (cost, start, letters) in paths.items():
                for letter, more in options:
                    if letter == " ":
                        if b == 0:
                            continue
                        total = begun = ended(a, b, word, cost, start) + more
                        state = b, 0, ""
                    elif letter:
                        k, longer = _class(letter), None if word is None else word + letter
                        state = b, k, longer if longer in self._beginnings else None
                        total, begun = cost + more - self.model[a, b, k], start
                    else:
                        state, total, begun = (a, b, word), cost + more, start
                    if state not in reached or total < reached[state][0]:
                        reached[state] = total, begun, (letters, letter) if letter else letters
            paths = reached
            if not space:
                before = c
        letters = min(((cost if b == 0 else ended(a, b, word, cost, start), letters)
                       for (a, b, word), (cost, start, letters) in paths.items()), key=lambda path: path[0])[1]
        found = []
        while letters:
            letters, letter = letters
            found.append(letter)
        return "".join(reversed(found)).split()

    def words(self, token: str) -> list[str]:
        """The words of a lower-case token or run of letters, restored where it is disguised."""
        if SPACED.fullmatch(token):
            return self.decode(token) if any(map(str.isalpha, token)) else []
        core = DECORATION.sub("", token).strip(EDGE)
        if core.isalpha():
            return self.decode(core) if STRETCHED.search(core) else [core]
        letters = sum(map(str.isalpha, core))
        parts = WORD.findall(core)
        disguised = any(c in LEET for c in core) or len(parts) > 2 and max(map(len, parts)) == 1
        return self.decode(core) if letters and disguised else parts

    def tokens(self, text: str) -> set[str]:
        """Distinct lower-case tokens of a text; a run of letters written apart counts as one token."""
        text = text.lower()
        return {*text.split(), *SPACED.findall(text)}


def stems(word: str) -> list[str]:
    """Beginnings of a word, and the whole word marked by its end."""
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)] + [word + "$"] * (len(word) > 2)


@dataclass
class Scorer:
    """Restores words, weighs them by ``lexicon`` and scores texts."""

    restorer: Restorer
    lexicon: dict[str, float]
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    factors: np.ndarray | None = None

    def __post_init__(self) -> None:
        self._memo: dict[str, tuple[tuple[str, float], ...]] = {}
        self._starts = {s[:3] for s in self.lexicon}

    def _weighed(self, token: str) -> tuple[tuple[str, float], ...]:
        found = []
        for word in self.restorer.words(token):
            if word[:3] in self._starts:
                weight = max(self.lexicon.get(s, 0.0) for s in stems(word))
                found += [(word, weight)] * (weight > 0)
        if len(self._memo) >= MEMO_WORDS:
            self._memo.clear()
        self._memo[token] = out = tuple(found)
        return out

    def features(self, text: str | None) -> list[float]:
        """Sum, density and maximum of the weights of a text's distinct words, and its length."""
        tokens, memo, found = self.restorer.tokens(text or ""), self._memo, {}
        for token in tokens:
            hits = memo.get(token)
            if hits is None:
                hits = self._weighed(token)
            if hits:
                found.update(hits)
        total, n = sum(found.values()), max(1, len(tokens))
        return [math.log1p(total), total / math.sqrt(n), total / n, max(found.values(), default=0.0), math.log(n)]

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.c_[np.ones(len(features)), np.clip((features - self.centre) / self.spread, -6, 6)]

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic model by Newton steps."""
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        x, self.factors = self._inputs(features), np.zeros(features.shape[1] + 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ self.factors))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
            self.factors += np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * self.factors)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; a text with no weighty word scores 0 when nothing was learned."""
        if self.factors is None or not texts:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-self._inputs(np.array([self.features(t) for t in texts])) @ self.factors))


def _stem_counts(restorer: Restorer, wanted: frozenset[str] | None) -> Callable:
    """Per task, in how many of its documents each (wanted) word beginning occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                words = {w for t in restorer.tokens(text or "") for w in restorer.words(t)}
                found = {s for w in words for s in stems(w)}
                counts.update(found if wanted is None else found & wanted)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["stem", "n"])
    return run


def fold(doc_id: int | None) -> int:
    """The fold of a document; those of fold 0 are held out of training."""
    return zlib.crc32(str(doc_id).encode()) % FOLDS


def train(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Fit a scorer on up to MAX_TRAINING_DOCS labelled documents outside fold 0.

    The lexicon and the logistic model see only this bounded sample, picked by a
    hash of doc_id; the character model is counted over all documents and uses no
    label. Without toxic and other documents among the labelled ones nothing is
    learned, and every text scores 0.
    """
    restorer = Restorer(character_model(docs))
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                          & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS != 0))
    chosen = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the limit above
    sizes = {int(t): n for t, n in sample.groupBy("toxic").count().collect()}
    scorer = Scorer(restorer, {})
    if not sizes.get(1) or not sizes.get(0):
        return scorer

    def counted(toxic: int, wanted: frozenset[str] | None) -> DataFrame:
        return (sample.where(F.col("toxic") == toxic).select("text")
                .mapInArrow(_stem_counts(restorer, wanted), "stem string, n bigint")
                .groupBy("stem").agg(F.sum("n").alias("n")))

    often = {s: n for s, n in counted(1, None).where(F.col("n") >= MIN_TOXIC_DOCS).collect()}
    other = {s: n for s, n in counted(0, frozenset(often)).collect()}
    for stem, n in often.items():
        a, b = n + 0.5, other.get(stem, 0) + 0.5
        # log odds less 1.64 standard errors, so that rare beginnings need clearer odds
        weight = math.log(a / (sizes[1] + 1)) - math.log(b / (sizes[0] + 1)) - 1.64 * math.sqrt(1 / a + 1 / b)
        if weight > MIN_WEIGHT:
            scorer.lexicon[stem] = weight
    words = {s[:-1]: n + other.get(s, 0) for s, n in often.items() if s.endswith("$")}
    scorer = Scorer(Restorer(restorer.model, {w: math.log(sum(words.values()) / n) for w, n in words.items()}), scorer.lexicon)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scorer.features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["toxic", "features"])

    rows = sample.select("toxic", "text").mapInArrow(featured, "toxic int, features array<double>").collect()
    scorer.fit(np.array([r.features for r in rows]), np.array([r.toxic for r in rows], float))
    return scorer


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs`` (doc_id, text).

    Null and empty texts are scored as texts without words; repeated rows get
    equal scores.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id"), scorer.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([fold(i) == 0 for i in ids.to_pylist()], pa.bool_()), pa.array(found, pa.float64()),
                 pa.array((found >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, held_out boolean, score double, predicted int")


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are not predicted to be toxic."""
    toxic = score(docs, train(docs, labels)).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, train(docs, read_table(spark, data_dir, "labels")))
