"""Passages of a given length that stand anywhere else in the corpus, found with suffix arrays.

An index over all suffixes would be many times the corpus. So only suffixes at sampled places are indexed: of all
short strings inside a window of the wanted length, the one with the lowest hash marks the window, and neighbouring
windows mostly share their mark. Equal windows have equal marks, so a passage can only repeat where a mark does.

The marked suffixes of a batch of texts form an array, sorted by the hash of the string at the mark and then of the
whole stretch that shares it. Arrays live in a logarithmic family: a new one is scanned against every level for
matches, becomes a level itself, and merges with levels of its size. A stretch that repeats whole is settled. Where
only the mark repeats, each window of the stretch goes through a second family. The work is spread by hash ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.corpus import StringHashes, documents, flat_text, id_and_text, mixed, small_batches
from shopcast.session import materialize

LENGTH = 200  # bytes
MARK = 128  # length of the strings that mark a window
BATCH_BYTES = 2 << 20
SENT = 1 << 22  # keys that a task gathers before it sends them to their shards
ARRAY = 1 << 16  # keys of a new array

REPEATED, OPEN = 1, 2  # what is known of a suffix: its stretch stands elsewhere; its windows must be looked up
PREFIX = np.uint64(0xFFFFFFFF00000000)


def in_order(keys: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Places of the keys by size, equal ones by their rest."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    if (same & (rest[order][1:] < rest[order][:-1])).any():
        order = np.lexsort((rest, keys))
    return order


class Family:
    """Sorted arrays of suffix keys in levels of growing size.

    The upper half of a key stands for the suffix's first bytes; the lower and a ``rest`` of 32 more bits stand for all
    that is compared. ``flags`` tells of each suffix, by its number, what the scans have found.

    Levels hold one entry for equal suffixes, however many there are. Of entries that only begin alike all are marked
    as open once there are two. So a new suffix changes one entry of a level at most, and a scan takes as long as the
    new array is, but for the binary search.
    """

    def __init__(self, size: int):
        self.flags, self.copy = np.zeros(size, np.uint8), np.zeros(size, bool)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, rest: np.ndarray) -> None:
        if not len(keys):
            return
        order = in_order(keys, rest)
        keys, rest, numbers = keys[order], rest[order], order + self.size
        self.size += len(keys)
        same = (keys[1:] == keys[:-1]) & (rest[1:] == rest[:-1])
        self.flags[numbers[1:][same]] |= REPEATED
        self.flags[numbers[:-1][same]] |= REPEATED
        self.copy[numbers[1:][same]] = True
        once = np.append(True, ~same)
        new = keys[once], rest[once], numbers[once]
        alike = (new[0][1:] ^ new[0][:-1]) & PREFIX == 0
        self.flags[new[2][1:][alike]] |= OPEN
        self.flags[new[2][:-1][alike]] |= OPEN
        for level in self.levels:
            new = self.scan(new, level)
        self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            a, b = self.levels.pop(), self.levels.pop()
            keys, rest, numbers = (np.concatenate(x) for x in zip(b, a))
            order = in_order(keys, rest)
            self.levels.append((keys[order], rest[order], numbers[order]))

    def scan(self, new: tuple[np.ndarray, np.ndarray, np.ndarray], level: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flag what of a new array and a level match each other; returns the new array without copies."""
        keys, rest, numbers = level
        first, end = np.searchsorted(keys, new[0] & PREFIX), np.searchsorted(keys, new[0] | ~PREFIX, "right")
        met = np.flatnonzero(first < end)
        at = np.searchsorted(keys, new[0][met])
        while True:  # entries with one key are told apart by their rest; there is hardly ever a second
            on = (at < end[met]) & (keys[np.minimum(at, len(keys) - 1)] == new[0][met])
            on[on] = rest[at[on]] < new[1][met[on]]
            if not on.any():
                break
            at += on
        known = at < end[met]
        known[known] = (keys[at[known]] == new[0][met[known]]) & (rest[at[known]] == new[1][met[known]])
        copies, others = met[known], met[~known]
        self.flags[numbers[at[known]]] |= REPEATED
        self.flags[new[2][copies]] |= REPEATED
        self.copy[new[2][copies]] = True
        self.flags[new[2][others]] |= OPEN
        self.flags[numbers[first[others]]] |= OPEN  # if there are more, they are marked already
        left = np.ones(len(new[0]), bool)
        left[copies] = False
        return tuple(x[left] for x in new)

    def found(self) -> np.ndarray:
        """Of equal stretches only the first needs to show its windows to others."""
        return np.where(self.copy, self.flags & REPEATED, self.flags)


def together(sizes: list[int], most: int) -> Iterator[slice]:
    """Neighbours whose sizes add up to ``most`` or just over it."""
    first, total = 0, 0
    for i, size in enumerate(sizes, 1):
        total += size
        if total >= most or i == len(sizes):
            yield slice(first, i)
            first, total = i, 0


def looked_up(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]], shards: int) -> DataFrame:
    """(doc_id, flags): what the family finds of each row's keys, a byte each; rows without any find are left out.

    ``keys_of`` gives the keys of a batch of rows, their rests and the number of keys of each row.
    """
    id_field = rows.schema["doc_id"].dataType.simpleString()

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, keys, rests and sizes of many batches at once, so that each shard gets few rows."""
        held, n = [], 0
        for batch in small_batches(batches, BATCH_BYTES):
            held.append((batch.column(0), *keys_of(batch)))
            n += len(held[-1][1])
            if n >= SENT:
                yield pa.concat_arrays([h[0] for h in held]), *(np.concatenate(x) for x in list(zip(*held))[1:])
                held, n = [], 0
        if held:
            yield pa.concat_arrays([h[0] for h in held]), *(np.concatenate(x) for x in list(zip(*held))[1:])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (row_ids, keys, rest, sizes) in enumerate(gathered(batches)):
            order = in_order(keys, rest)
            surplus = np.zeros(len(keys), bool)  # a key's third and later places here repeat for certain
            surplus[2:] = (keys[order][2:] == keys[order][:-2]) & (rest[order][2:] == rest[order][:-2])
            settled, order = order[surplus], order[~surplus]
            shard = (keys[order] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            borders = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
            name = TaskContext.get().partitionId() << 32 | number
            full = [s for s in range(shards) if borders[s] < borders[s + 1]]
            places = [order[borders[s] : borders[s + 1]] for s in full]
            if len(settled):
                full.append(name % shards)
                places.append(settled)
            ids = pa.ListArray.from_arrays(pa.array([0] + [len(row_ids)] * len(full), pa.int32()), row_ids)
            columns = [
                pa.array(full, pa.int32()),
                pa.array([name] * len(full), pa.int64()),
                ids,  # with a batch's first row only
                pa.array([sizes.astype(np.uint32).tobytes() if i == 0 else b"" for i in range(len(full))], pa.binary()),
                pa.array([p.astype(np.uint32).tobytes() for p in places], pa.binary()),
                *(pa.array([b"" if p is settled else x[p].tobytes() for p in places], pa.binary()) for x in (keys, rest)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "batch", "ids", "sizes", "places", "keys", "rest"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        table = pa.Table.from_batches(table)
        keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in table["keys"]]
        family = Family(sum(map(len, keys)))
        rests = [np.frombuffer(r.as_buffer(), np.uint32) for r in table["rest"]]
        for part in together(list(map(len, keys)), ARRAY):
            family.add(np.concatenate(keys[part]), np.concatenate(rests[part]))
        flags, borders = family.found(), np.cumsum([0, *map(len, keys)])
        certain = [bytes([REPEATED]) * (len(p.as_buffer()) // 4) for p in table["places"]]
        found = pa.array([flags[a:b].tobytes() if a < b else c for a, b, c in zip(borders, borders[1:], certain)], pa.binary())
        yield from table.select(["batch", "ids", "sizes", "places"]).append_column("flags", found).to_batches(64)

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_batch: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                by_batch.setdefault(row["batch"], []).append(row)
        for parts in by_batch.values():
            head = next(p for p in parts if p["sizes"])
            borders = np.cumsum([0, *np.frombuffer(head["sizes"], np.uint32)])
            flags = np.zeros(borders[-1], np.uint8)
            for part in parts:
                flags[np.frombuffer(part["places"], np.uint32)] = np.frombuffer(part["flags"], np.uint8)
            own = [(i, flags[a:b]) for i, a, b in zip(head["ids"], borders, borders[1:])]
            own = [(i, f.tobytes()) for i, f in own if f.any()]
            ids = pa.array([i for i, _ in own], batch.schema.field("ids").type.value_type)
            yield pa.RecordBatch.from_arrays([ids, pa.array([f for _, f in own], pa.binary())], ["doc_id", "flags"])

    common = f"batch long, ids array<{id_field}>, sizes binary, places binary"
    dealt = rows.mapInArrow(split, f"shard int, {common}, keys binary, rest binary").repartition(shards, "shard")
    found = dealt.mapInArrow(search, f"{common}, flags binary").repartition(shards, "batch")
    return found.mapInArrow(regroup, f"doc_id {id_field}, flags binary").dropDuplicates(["doc_id"])


@dataclass
class Stretches:
    """Runs of neighbouring windows with one mark, over a batch of texts."""

    hashes: StringHashes
    first: np.ndarray  # window of each run
    last: np.ndarray
    marks: np.ndarray
    periodic: np.ndarray  # the mark occurs twice, so windows of one run may be equal
    sizes: np.ndarray  # number of runs in each text


def stretches(texts: pa.Array, length: int) -> Stretches:
    data, borders = flat_text(texts)
    mark = length * MARK // LENGTH
    width, hashes = length - mark + 1, StringHashes(data)
    n = len(data) - mark + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return Stretches(hashes, none, none, none.astype(np.uint64), none.astype(bool), np.zeros(len(texts), np.int64))
    grams = hashes.all_of(mark)
    blocks = np.full((-(-n // width)) * width, ~np.uint64(0))
    blocks[:n] = grams
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    lowest = np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows])
    row = np.repeat(np.arange(len(texts)), np.diff(borders))
    inside = row[:windows] == row[length - 1 :]
    begins, ends = inside.copy(), inside.copy()
    goes_on = inside[1:] & inside[:-1] & (lowest[1:] == lowest[:-1]) & (row[1:windows] == row[: windows - 1])
    begins[1:] &= ~goes_on
    ends[:-1] &= ~goes_on
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    marks = lowest[first]
    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    periodic = last - first >= width
    for a in range(0, len(first), 20_000):
        part = slice(a, a + 20_000)
        at = first[part] + (views[first[part]] == marks[part, None]).argmax(1)
        periodic[part] |= (views[np.minimum(at, last[part])] == marks[part, None]).sum(1) > 1
    return Stretches(hashes, first, last, marks, periodic, np.bincount(row[first], minlength=len(texts)))


def open_windows(found: Stretches, flags: np.ndarray) -> np.ndarray:
    """Windows that may stand elsewhere although their stretch doesn't, or that others must be compared with."""
    chosen = (flags & OPEN > 0) | found.periodic & (flags & REPEATED == 0)
    sizes = (found.last - found.first + 1)[chosen]
    return np.repeat(found.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def row_flags(column: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """The flags of all rows end to end; zeros for a row without any."""
    return np.concatenate([np.zeros(0, np.uint8), *(np.frombuffer(f, np.uint8) if f else np.zeros(n, np.uint8) for f, n in zip(column.to_pylist(), sizes))])


def remove(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row.

    ``kept`` holds a text's UTF-8 bytes without those covered by a string of ``length`` bytes that also starts anywhere
    else in the corpus, the same text included. Strings are judged on the input and never cross texts. A missing text is
    empty. Ids are taken to be unique.
    """
    shards = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    source = id_and_text(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def stretch_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = stretches(batch.column(1), length)
        whole = found.hashes.of(found.first, found.last + length)
        return mixed(found.marks) & PREFIX | whole >> np.uint64(32), whole.astype(np.uint32), found.sizes

    def window_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = stretches(batch.column(1), length)
        starts = open_windows(found, row_flags(batch.column(2), found.sizes))
        borders = flat_text(batch.column(1))[1]
        return found.hashes.of(starts, starts + length), np.zeros(len(starts), np.uint32), np.diff(np.searchsorted(starts, borders))

    def cut(last: bool) -> Callable:
        """Cut out what is known to repeat. Until the ``last`` time, texts with open windows are passed on whole."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, BATCH_BYTES):
                data, borders = flat_text(batch.column(1))
                found = stretches(batch.column(1), length)
                flags = row_flags(batch.column(2), found.sizes)
                starts = open_windows(found, flags)
                n_open = np.diff(np.searchsorted(starts, borders))
                edges = np.zeros(len(data) + 1, np.int32)
                whole = flags & REPEATED > 0
                np.add.at(edges, found.first[whole], 1)
                np.add.at(edges, found.last[whole] + length, -1)
                if last:
                    again = starts[row_flags(batch.column(3), n_open) & REPEATED > 0]
                    np.add.at(edges, again, 1)
                    np.add.at(edges, again + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                begins = borders[:-1][borders[:-1] < len(data)]
                opens[begins] = gone[begins]
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[borders]) for x in (gone, opens))
                left = n_open > 0 if not last else np.zeros(batch.num_rows, bool)
                kept = [None if later else data[a:b][~gone[a:b]].tobytes() for a, b, later in zip(borders, borders[1:], left)]
                columns = [batch.column(0), *(pa.array(x.astype(np.int64)) for x in (np.diff(borders), removed, spans)), pa.array(kept, pa.binary())]
                if not last:
                    columns += [pa.array([c[i].as_py() if later else None for i, later in enumerate(left)], c.type) for c in batch.columns[1:3]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "text", "flags"][: len(columns)])

        return run

    def beside(rows: DataFrame, found: DataFrame, name: str) -> DataFrame:
        found = found.select(F.col("doc_id").alias("id"), F.col("flags").alias(name))
        return rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")

    result = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    marked = beside(source, looked_up(source, stretch_keys, shards), "flags").mapInArrow(cut(False), f"{result}, text string, flags binary")
    marked = materialize(marked, "repeats")
    unsettled = marked.filter("kept IS NULL").select("doc_id", "text", "flags")
    settled = beside(unsettled, looked_up(unsettled, window_keys, shards), "windows").mapInArrow(cut(True), result)
    return marked.filter("kept IS NOT NULL").drop("text", "flags").union(settled)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it repeats passages of 200 bytes, and a digest of what is left without them."""
    return remove(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
