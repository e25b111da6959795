"""Byte-level BPE as a lazily determinised transducer, and a streaming decoder.

The encoding of a text's every prefix ends in one token that may follow the one
before it: a pair of tokens may stand side by side if the merges leave it as it is.
The transducer reads bytes and keeps all tokens that have begun and may go on, each
with the token before it. Such a set is one state; states and their transitions are
made when first met. Each transition writes the token that ends the encoding so far.
Encodings that can still go on soon agree on all but their last tokens; what they
agree on is emitted, after LOOKAHEAD bytes or at the end of the part.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ridestream.sources.tables import read_table

# Splits a text into the parts that are encoded separately.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPACES = re.compile(r"\s\s")  # any white space of SPLIT, and \x1c to \x1f
MAX_STATES, MAX_MOVES = 200_000, 1_000_000
MEMO_WORDS, MEMO_PARTS = 250_000, 250_000  # in each of a memo's two generations
DECODE_TOKENS = 4096
LOOKAHEAD = 4096  # bytes
BEGINNING = 6  # bytes; many parts begin alike

# Of each token that has begun: its node in the trie, and the token before it.
State = tuple[tuple[int, int | None], ...]
START: State = ((0, None),)


def read_ranks(rank_file: str) -> bytes:
    """The contents of a rank file: a base64 token and its rank on each line."""
    with open(rank_file, "rb") as f:
        return f.read()


class Transducer:
    """Encodes parts of text byte by byte."""

    def __init__(self, rank_lines: bytes) -> None:
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.size = {rank: len(token) for token, rank in self.ranks.items()}
        self.halves = Memo(self._halves, len(self.ranks) + 1)
        self.may_follow = Memo(self._may_follow, MAX_MOVES)
        # a trie of the tokens: node * 256 + byte leads on, and a node may be a token and the beginning of longer ones
        self.trie: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        self.depth = [0]
        for token, rank in self.ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                node = self.trie.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(None)
                    self.depth.append(depth)
            self.token_at[node] = rank
        self.goes_on = {key >> 8 for key in self.trie}
        self._forget()

    def _forget(self) -> None:
        self.states: dict[State, int] = {START: 0}
        self.held: list[State] = [START]
        self.moves: dict[int, tuple[int, int]] = {}  # 256 * state + byte to 256 * the next state, and the token that ends
        self.begun: dict[bytes, tuple[int, list[int]]] = {}  # what _read gives for the beginnings of parts

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a byte, and for a token that merges never make."""
        data = self.tokens[token]
        cuts = ((self.ranks.get(data[:n]), self.ranks.get(data[n:])) for n in range(1, len(data)))
        return next(((a, b) for a, b in cuts if a is not None and b is not None and max(a, b) < token
                     and self.may_follow[None, a] and self.may_follow[None, b] and self.stay_apart(a, b, token)), None)

    def stay_apart(self, a: int, b: int, until: int) -> bool:
        """True if no merge ranked before ``until`` joins bytes of ``a`` with bytes of ``b``.

        Undoes the merges that made the two tokens, the latest first, and looks at
        each pair of neighbours at the boundary: had their own merge come before the
        merge just undone, it would have taken place. Of equal merges the left one
        comes first.
        """
        rank, tokens, halves = self.ranks.get, self.tokens, self.halves
        while True:
            joined = rank(tokens[a] + tokens[b])
            if joined is not None and joined < until:
                return False
            left, right = halves[a], halves[b]
            if left and (a > b or not right):
                until, a = min(until, a), left[1]
            elif right:
                until, b = min(until, b + 1), right[0]
            else:
                return True

    def _may_follow(self, pair: tuple[int | None, int]) -> bool:
        """True if the merges leave the two tokens side by side; if the first is None, whether they make the second."""
        before, token = pair
        if before is None:
            return len(self.tokens[token]) == 1 or self.halves[token] is not None
        return self.stay_apart(before, token, len(self.ranks) + 1)

    def _next(self, state: State, byte: int) -> tuple[State, int]:
        """The state after ``byte`` and the token that ends there."""
        follow, token_at, goes_on = self.trie.get, self.token_at, self.goes_on
        begun, ended = [], None
        for node, before in state:  # from the unfinished token that begins first
            node = follow(node << 8 | byte)
            if node is None:
                continue
            if ended is None and (token := token_at[node]) is not None and self.may_follow[before, token]:
                ended = token
            if node in goes_on:
                begun.append((node, before))
        return (*begun, (0, ended)), ended

    def _read(self, at: int, data: bytes, ends: list[int]) -> int:
        """Goes on from a state over ``data``; adds the token that ends at each byte to ``ends``."""
        known, add = self.moves.get, ends.append
        for byte in data:
            move = known(at + byte)
            if move is None:
                state, ended = self._next(self.held[at >> 8], byte)
                number = self.states.setdefault(state, len(self.held) << 8)
                if number >> 8 == len(self.held):
                    self.held.append(state)
                move = self.moves[at + byte] = number, ended
            at, ended = move
            add(ended)
        return at

    def _settled(self, ends: list[int], state: State) -> int:
        """How many bytes, of those that ``ends`` has tokens for, have their final tokens whatever follows."""
        at = {len(ends) - self.depth[node] for node, _ in state}
        while len(at) > 1 and min(at) >= 0:
            last = max(at)
            at.remove(last)
            at.add(last - self.size[ends[last - 1]])
        return max(0, min(at))

    def _emitted(self, ends: list[int], until: int) -> list[int]:
        """The tokens of the first ``until`` bytes, found from the last one back."""
        out = []
        while until:
            out.append(ends[until - 1])
            until -= self.size[out[-1]]
        return out[::-1]

    def encode_part(self, data: bytes) -> tuple[int, ...]:
        """The tokens of one part."""
        rank = self.ranks.get(data)
        if rank is not None and self.may_follow[None, rank]:
            return (rank,)
        if max(len(self.held), len(self.begun)) > MAX_STATES or len(self.moves) > MAX_MOVES:
            self._forget()
        beginning = data[:BEGINNING]
        if beginning not in self.begun:
            ends = []
            self.begun[beginning] = self._read(0, beginning, ends), ends
        at, ends = self.begun[beginning]
        out, ends = [], ends.copy()
        for start in range(BEGINNING, len(data), LOOKAHEAD):
            if start > BEGINNING:
                sure = self._settled(ends, self.held[at >> 8])
                out += self._emitted(ends, sure)
                del ends[:sure]
            at = self._read(at, data[start:start + LOOKAHEAD], ends)
        return (*out, *self._emitted(ends, len(ends)))


class Memo(dict):
    """Remembers results for keys; once ``limit`` are held, those not asked for again are dropped."""

    def __init__(self, result: Callable[[Any], Any], limit: int) -> None:
        super().__init__()
        self.result, self.limit, self.older = result, limit, {}

    def __missing__(self, key: Any) -> Any:
        found = self.older[key] if key in self.older else self.result(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class Encoder:
    """Encodes and decodes texts; remembers words, taken with a space before them, and the parts of others."""

    def __init__(self, rank_lines: bytes) -> None:
        self.transducer = Transducer(rank_lines)
        self.parts = Memo(lambda part: self.transducer.encode_part(part.encode()), MEMO_PARTS)
        self.words = Memo(self._word, MEMO_WORDS)

    def _word(self, word: str) -> tuple[int, ...]:
        return self.parts[" " + word] if word.isalpha() else self._parts(" " + word)

    def _parts(self, text: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.parts.__getitem__, SPLIT.findall(text))))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text. Where white space stands alone, no part crosses a space, so words can be looked up."""
        if SPACES.search(text):
            return list(self._parts(text))
        first, *rest = text.split(" ")
        return [*self._parts(first), *chain.from_iterable(map(self.words.__getitem__, rest))]

    def decode(self, tokens: Iterable[int]) -> Iterator[str]:
        """Text of a stream of tokens, in pieces; a character split over tokens appears with its last byte."""
        decoder, token_bytes = codecs.getincrementaldecoder("utf-8")("replace"), self.transducer.tokens
        in_bytes = map(token_bytes.__getitem__, tokens)
        while part := b"".join(islice(in_bytes, DECODE_TOKENS)):
            yield decoder.decode(part)
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=1)  # one per Python worker, kept from task to task
def _encoder(rank_lines: bytes) -> Encoder:
    return Encoder(rank_lines)


def round_trip(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row of ``docs`` (doc_id, text).

    The digests are of the decimal ids joined by spaces and of the text decoded
    from them. Null and empty texts have no tokens; repeated rows get equal results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_lines)
        written = {rank: str(rank) for rank in encoder.transducer.tokens}
        gc.disable()  # the encoder keeps many tuples, none in a cycle; searching them for cycles took a quarter of the time
        try:
            for batch in batches:
                sizes, ids, decoded = [], [], []
                for text in batch.column("text").to_pylist():
                    tokens, digest = encoder.encode(text or ""), hashlib.sha256()
                    for part in encoder.decode(tokens):
                        digest.update(part.encode())
                    sizes.append(len(tokens))
                    ids.append(hashlib.sha256(" ".join(map(written.__getitem__, tokens)).encode()).hexdigest())
                    decoded.append(digest.hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        finally:
            gc.enable()

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode all documents; the ranks default to the 50k tokens in the folder TOKENIZER_DIR."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read_table(spark, data_dir, "documents"), read_ranks(rank_file))
