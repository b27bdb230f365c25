"""Byte-level BPE encoding and decoding with transducers.

A rank file fixes how every byte string is cut into tokens. Two facts turn that
into a left-to-right machine: a cut is the right one exactly if every two
neighbouring tokens would also be cut so on their own, and every prefix has one
right cut. So the machine's state is what can still matter: the last settled
token and, for each later border, the token that ends there. A token is emitted
as soon as every way to go on agrees on it, which is at most one longest token later.

Moves between states are worked out when texts often need them, and kept. Elsewhere
the rest of a piece is cut without new states, by trying the longest tokens first.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.corpus import ASCII_SPLIT_PATTERN, SPLIT_PATTERN, documents, id_and_text, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
KEPT = 150_000  # pieces, pairs or moves a worker remembers before it starts anew
TIMES = 16  # a move is needed before it is worked out
LONG = 200  # bytes; what is left of a longer piece always takes the states, which don't grow with it


def read_ranks(raw: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines())}


class Often:
    """Tells roughly what has been met ``TIMES`` times before, in one megabyte."""

    def __init__(self):
        self.met, self.n = bytearray(1 << 20), 0

    def __call__(self, key: int) -> bool:
        """Whether ``key`` comes often; now and then a rarer one seems to."""
        at = key * 0x9E3779B1 >> 12 & 0xFFFFF
        times = self.met[at]
        if times == TIMES:
            return True
        if not times:
            if self.n > 300_000:
                self.met, self.n = bytearray(1 << 20), 0
            self.n += 1
        self.met[at] += 1
        return False


class Encoder:
    """Cuts byte strings into tokens, byte by byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.starts = {token[:n] for token in ranks for n in range(1, len(token))}
        self.heads = dict.fromkeys(self.starts, -1) | ranks
        self.edges: tuple[dict[int, list[tuple[bytes, int]]], ...] = ({}, {})
        self.joined: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.fits: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = (-1, b"", ())
        self.states, self.numbers, self.moves, self.often = [start], {start: 0}, {}, Often()

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that are joined last into ``token``; None for a byte or a token no joins lead to."""
        known = self.joined.get(token, False)
        if known is False:
            parts, most = [token[i : i + 1] for i in range(len(token))], self.ranks[token]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, most), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == most:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self.joined[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return known

    def edge(self, rank: int, side: int) -> list[tuple[bytes, int]]:
        """The symbols that stood at one end of a token while it was joined, each with the rank that used it up."""
        known = self.edges[side].get(rank)
        if known is not None:
            return known
        token = self.tokens[rank]
        out, until = [(token, len(self.ranks) + 1)], rank
        while halves := self.halves(token):
            token = halves[side]
            out.append((token, until))
            until = self.ranks[token]
        self.edges[side][rank] = out
        return out

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbours (``left`` is -1 at the start) are both tokens of what they spell together.

        They aren't if two symbols that meet at the border join before either is used up on its own side.
        Of equal ranks, the join further left goes first.
        """
        token = self.tokens[right]
        if len(token) > 1 and self.halves(token) is None:
            return False
        if left < 0:
            return True
        before = self.edge(left, 1)
        for b, until_b in self.edge(right, 0):
            for a, until_a in before:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < until_a and rank <= until_b:
                    return False
        return True

    def fit(self, left: int, right: int) -> bool:
        key = left << 32 | right
        known = self.fits.get(key)
        if known is None:
            if len(self.fits) > 2 * KEPT:
                self.fits.clear()
            known = self.fits[key] = self.stay_apart(left, right)
        return known

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Work out where ``byte`` leads and which tokens it settles.

        A state is (last settled token, bytes since, for each of those bytes the token that ends there).
        """
        settled, text, ends = self.states[state]
        text += bytes((byte,))
        n = len(text)
        for first in range(n):
            token = self.ranks.get(text[first:])
            if token is not None and self.fit(ends[first - 1] if first else settled, token):
                ends += (token,)
                break
        else:
            raise ValueError("the rank file lacks single bytes")
        cut, tokens = n, self.tokens  # the last border on the way to every border from which a token may still start
        for first in range(n):
            if text[first:] in self.starts:
                other = first
                while cut != other:
                    if cut > other:
                        cut -= len(tokens[ends[cut - 1]])
                    else:
                        other -= len(tokens[ends[other - 1]])
                if not cut:
                    break
        after = (ends[cut - 1], text[cut:], ends[cut:]) if cut else (settled, text, ends)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number, self.path(ends[:cut]) if cut else ()

    def path(self, ends: tuple[int, ...]) -> tuple[int, ...]:
        """The tokens that lead to the last border."""
        out, at = (), len(ends)
        while at > 0:
            out = (ends[at - 1], *out)
            at -= len(self.tokens[ends[at - 1]])
        return out

    def follow(self, state: int, rest: bytes) -> list[int]:
        """The tokens from a state to the end of ``rest``, without new states.

        The longest token that fits is nearly always the right one. Where none goes on, the one before was too long.
        As every border is reached by one cut only, a border that leads nowhere isn't tried again.
        """
        settled, text, _ = self.states[state]
        text += rest
        end, heads, known, tokens = len(text), self.heads.get, self.fits.get, self.tokens
        path: list[int] = []
        nowhere: set[int] = set()
        at, left = 0, settled
        while at < end:
            for n in range(at + 1, end + 1):
                rank = heads(text[at:n])
                if rank is None:
                    break
                if rank >= 0:
                    token, stop = rank, n
            while stop in nowhere or not (known(left << 32 | token) or self.fit(left, token)):
                token = None
                while token is None:  # the next shorter one
                    stop -= 1
                    if stop > at:
                        token = self.ranks.get(text[at:stop])
                    else:
                        nowhere.add(at)
                        token = path.pop()
                        at, left = at - len(tokens[token]), path[-1] if path else settled
            path.append(token)
            at, left = stop, token
        return path

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.moves) > KEPT:
            self._forget()
        out: list[int] = []
        state, moves = 0, self.moves
        for at, byte in enumerate(piece):
            key = state << 8 | byte
            step = moves.get(key)
            if step is None:
                if len(piece) - at < LONG and not self.often(key):
                    out += self.follow(state, piece[at:])
                    return out
                step = moves[key] = self.move(state, byte)
            state, settled = step
            if settled:
                out += settled
        out += self.path(self.states[state][2])
        return out


class TextEncoder:
    """Whole texts to packed 32-bit ids; recurring pieces are looked up."""

    def __init__(self, raw: bytes, pattern: str):
        self.encoder = Encoder(read_ranks(raw))
        self.split = regex.compile(pattern).findall
        self.split_ascii = re.compile(ASCII_SPLIT_PATTERN).findall if pattern == SPLIT_PATTERN else self.split  # twice as fast
        self.pieces: dict[str, bytes] = {}
        self.recent: dict[str, bytes] = {}  # met once

    def __call__(self, text: str) -> bytes:
        if len(self.pieces) > KEPT:
            self.pieces.clear()
        pieces = (self.split_ascii if text.isascii() else self.split)(text)
        out = list(map(self.pieces.get, pieces))
        if None in out:
            for i, ids in enumerate(out):
                if ids is None:
                    out[i] = self.new(pieces[i])
        return b"".join(out)

    def new(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)  # remembered earlier in the same text
        if ids is None:
            ids = self.recent.pop(piece, None)
            if ids is not None:
                self.pieces[piece] = ids
                return ids
            ids = array("i", self.encoder.encode(piece.encode())).tobytes()
            if len(piece) < 100:
                if len(self.recent) > KEPT // 2:
                    self.recent.clear()
                self.recent[piece] = ids
        return ids


@lru_cache(2)
def text_encoder(raw: bytes, pattern: str) -> TextEncoder:
    return TextEncoder(raw, pattern)


@lru_cache(2)
def vocabulary(raw: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(raw).items()}


def decode_stream(chunks: Iterable[list[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text as its ids arrive; a character split between chunks comes out with its last byte.

    The decoder's state is the unfinished character. Bytes that are no UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids)))
    yield decoder.decode(b"", True)


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids) for every row; an empty or missing text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file
    source = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = text_encoder(shared.value, pattern)
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                packed = [coded(text) for text in batch.column(1).to_pylist()]
                borders = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(borders), ids)], ["doc_id", "token_ids"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decoded(token_ids: Column | str, ranks: bytes, spark: SparkSession) -> Column:
    """The text of a column of token ids."""
    shared = spark.sparkContext.broadcast(ranks)  # one vocabulary file

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        tokens = vocabulary(shared.value)
        chunks = lambda ids: (ids[i : i + 4096] for i in range(0, len(ids), 4096))
        return pa.array(["".join(decode_stream(chunks(row.values.to_numpy().tolist()), tokens)) if row.is_valid else None for row in column], pa.string())

    return run(token_ids)


def coded_documents(spark: SparkSession, folder: str, ranks_file: str = RANKS) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the text decoded from them."""
    ranks = tokenizer_file(ranks_file)
    coded = encode(documents(spark, folder), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded("token_ids", ranks, spark).cast("binary"), 256).alias("decoded_sha256"),
    )
