"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton enumerates every piece of the vocabulary that ends at
each character. The Viterbi table holds only the best score up to there and its
number of pieces. Ties follow the tokenizer: of equal scores the path whose last
piece is longest wins, as it was found first.

Spaces are written as ``▁`` and no piece has one after another character, so each
run of spaces with the word behind it is decoded on its own, and a word's count is
remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridestream.sources.tables import read_table

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character that no piece covers
MEMO_WORDS = 1_000_000

Vocabulary = tuple[tuple[str, float], ...]
Match = tuple[int, tuple[int, float, int]]  # its last character; length, score and number of pieces
NOT_REACHED = float("-inf")


def read_vocabulary(model_file: str) -> Vocabulary:
    """(piece, score) of the pieces that text can match; control and byte pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    skipped = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not skipped(i))


class Counter:
    """Counts the pieces of texts; characters outside the vocabulary count one per byte of UTF-8."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary):
            raise ValueError("a piece goes on after a space, so words cannot be decoded on their own")
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score, 1))
        self.pieces.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.memo: dict[str, int] = {}

    def pieces_of(self, segment: str) -> int:
        """Number of pieces on the best path through a segment."""
        score, count = [0.0] + [NOT_REACHED] * len(segment), [0] * (len(segment) + 1)
        covered = self.single.issuperset(segment)
        matches = self.pieces.iter(segment)
        for end, (length, own, pieces) in matches if covered else self._with_unknown(segment, matches):
            end += 1
            total = score[end - length] + own
            if total > score[end]:
                score[end], count[end] = total, count[end - length] + pieces
        return count[-1]

    def _with_unknown(self, segment: str, matches: Iterator[Match]) -> Iterator[Match]:
        """The matches by their end, from the longest to the shortest, and one for each character without a piece."""
        own = ((end, (1, self.unknown, len(char.encode()))) for end, char in enumerate(segment) if char not in self.single)
        return merge(matches, own, key=lambda match: (match[0], -match[1][0]))

    def _remembered(self, segment: str) -> int:
        if len(self.memo) >= MEMO_WORDS:
            self.memo.clear()
        self.memo[segment] = n = self.pieces_of(segment)
        return n

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; null and empty texts have none."""
        if not text:
            return 0
        total, known = 0, self.memo.get
        for segment in SEGMENT.findall(SPACE + text.replace(" ", SPACE)):
            n = known(segment)
            total += self._remembered(segment) if n is None else n
        return total


@lru_cache(maxsize=1)  # one per Python worker, kept from task to task
def _counter(vocabulary: Vocabulary) -> Counter:
    return Counter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_tokens, n_chars) of every row of ``docs`` (doc_id, text); repeated rows get equal counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary).count
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(count, texts), pa.int64()), pa.array((len(t or "") for t in texts), pa.int64())],
                names=["doc_id", "n_tokens", "n_chars"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, n_chars bigint")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all documents; the model file defaults to the 32k pieces in the folder TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(model_file))
