"""What the text operators share: reading documents and flat byte arrays."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.sources.tables import table

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The same pieces for texts of ASCII characters only.
ASCII_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text) with a missing text as the empty one."""
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end, and the n + 1 borders of its rows."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def small_batches(batches: Iterable[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text (column 1); a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        borders = flat_text(batch.column(1))[1]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(borders, borders[first] + most_bytes, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def mixed(keys: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit keys, so that any of their bits can pick a bucket."""
    keys = keys.astype(np.uint64)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = mixed(np.arange(1, 257)) | np.uint64(1)


KNOWN_POWERS: dict[int, np.ndarray] = {}  # of the two bases
KEPT_POWERS = 1 << 18  # longer runs are worked out anew, which takes less than holding them in each worker


def powers(base: np.uint64, n: int) -> np.ndarray:
    known = KNOWN_POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, KEPT_POWERS), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if len(known) == KEPT_POWERS:
            KNOWN_POWERS[int(base)] = known
    return known[:n]


class StringHashes:
    """64-bit hashes of any substrings of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of every string of ``length`` bytes, by its first byte."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length])


WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
NO_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def words(data: np.ndarray, borders: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a batch, A-Z as a-z, and where each row's words begin (n + 1 borders).

    ``between`` marks the bytes that separate words. Words never span two rows.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(borders), np.int64)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[borders[:-1]] = inside[borders[:-1]]
    starts = np.flatnonzero(begins)
    stop = ~inside
    stop[borders] = True
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, "right")]
    return StringHashes(LOWER[data]).of(starts, ends), np.searchsorted(starts, borders)


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * BASE + hashes[i : i + n]
    return mixed(out)
