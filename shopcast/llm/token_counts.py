"""Token counts by rank-synchronous merging.

The pieces of a batch of texts are held end to end in flat arrays. In each round
every piece joins its own lowest-ranked pair, all pieces at once, until no piece
has a pair left that may join; what survives is counted. Counts of recurring
pieces are remembered, so a round only works on new ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.corpus import SPLIT_PATTERN, documents, id_and_text, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
KEPT = 1_000_000  # pieces a worker remembers before it starts anew
NEVER = np.int64(1) << 40


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Merger:
    """The merge list of a byte-level BPE vocabulary as sorted arrays."""

    def __init__(self, raw: bytes):
        model = json.loads(raw)
        ids = model["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.joined = keys[order], order.astype(np.int64), np.array([ids[a + b] for a, b in pairs], np.int64)
        self.of_byte = np.array([ids[x] for x in byte_letters()], np.int64)
        special = [t["content"] for t in model.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def survivors(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols each (non-empty) piece ends with."""
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, active = lengths.copy(), np.arange(len(pieces))
        while len(active):
            ends = np.cumsum(lengths)
            starts = ends - lengths
            ranks = np.full(len(symbols), NEVER)
            ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
            ranks[ends - 1] = NEVER
            lowest = np.minimum.reduceat(ranks, starts)
            chosen = (ranks == np.repeat(lowest, lengths)) & (ranks < NEVER)
            at = np.flatnonzero(chosen)
            # In a run such as aaa, where chosen pairs share a symbol, every second pair joins, from the left.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.joined[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            lengths = np.add.reduceat(keep, starts, dtype=np.int64)
            counts[active] = lengths
            going = (lowest < NEVER) & (lengths > 1)
            symbols = symbols[keep & np.repeat(going, ends - starts)]
            lengths, active = lengths[going], active[going]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > KEPT:
            self.known.clear()
        known, split = self.known, []
        extra = [0] * len(texts)
        for i, text in enumerate(texts):
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                extra[i] = len(parts) - 1
                split.append([piece for part in parts for piece in self.split(part)])
            else:
                split.append(self.split(text))
        new = list({piece for pieces in split for piece in pieces if piece not in known})
        for first in range(0, len(new), 100_000):
            some = new[first : first + 100_000]
            known.update(zip(some, self.survivors([p.encode() for p in some]).tolist()))
        return [sum(map(known.__getitem__, pieces)) + more for pieces, more in zip(split, extra)]


@lru_cache(2)
def merger(raw: bytes) -> Merger:
    return Merger(raw)


def count_tokens(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row; a missing text counts as empty, with 0 of both.

    A special token's own spelling inside a text counts as one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file
    source = id_and_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = merger(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                counts = pa.array(merge.count(batch.column(1).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), counts], ["doc_id", "n_bytes", "n_tokens"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: its bytes, its tokens and whether they exceed a model's context of ``limit`` tokens."""
    counted = count_tokens(documents(spark, folder), tokenizer_file(VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
