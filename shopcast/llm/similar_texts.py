"""Texts that share most of their word shingles, found exactly and without comparing all pairs.

Two sets with a Jaccard similarity of 0.8 differ in few elements for their size. The universe of shingles is
dealt into segments by hash, with as many segments as the size band calls for. Each differing element spoils one
segment at most, so two similar sets agree on a known number of segments at least. How often a segment's content
occurs says what it costs to look at: a set drops out if too few of its segments occur anywhere else, and of the
others only the rarest that must contain a match are indexed.

Sets that meet in the index form families. Within a family all similarities are exact: sets are compared in
blocks, and once two sets are connected they aren't compared again, since only the groups are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.llm.components import components
from shopcast.llm.corpus import documents, flat_text, id_and_text, mixed, shingles, small_batches, words
from shopcast.llm.members import told_apart

SHINGLE = 5
SIMILAR = 80  # per cent of the union
BAND = 1.5  # ratio of the largest to the smallest set of a size band
PLAIN = 30  # in bands of up to so many elements each element is a segment
BATCH_BYTES = 1 << 20
BLOCK = 256  # sets compared in one task with as many others


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; one for the whole text if it has fewer words than a shingle."""
    data, borders = flat_text(texts)
    hashes, first = words(data, borders)
    found = shingles(hashes, SHINGLE)
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(found[a : b - SHINGLE + 1]))
        else:
            out.append(shingles(np.append(hashes[a:b], np.uint64(b - a)), b - a + 1) if b > a else np.zeros(0, np.uint64))
    return out


def set_key(elements: np.ndarray) -> int:
    """Names a set by its content."""
    return int((mixed(elements) + np.uint64(len(elements))).sum(dtype=np.uint64).astype(np.int64)) if len(elements) else 0


def segment_count(largest: float) -> int:
    """Segments of a band: a set then fills more of them than elements may differ, by six standard deviations at least."""
    return int(0.28 * largest + 1.5 * largest**0.5)


def segments(elements: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each band where a similar set may lie: the contents of the segments, and how many of them any similar set shares."""
    n = len(elements)
    spoiled = n * (100 - SIMILAR) // SIMILAR  # elements in one of two similar sets only
    band = int(np.log(n) / np.log(BAND) + 1e-9)
    hashed = mixed(elements)
    for b in range(band, int(np.log(n * 100 / SIMILAR) / np.log(BAND) + 1e-9) + 1):
        largest = BAND ** (b + 1)
        if largest <= PLAIN:
            content = hashed
        else:
            home = (hashed >> np.uint64(32)) * np.uint64(segment_count(largest)) >> np.uint64(32)
            order = np.argsort(home, kind="stable")
            starts = np.flatnonzero(np.diff(home[order], prepend=np.uint64(1 << 40)))
            content = np.add.reduceat(mixed(hashed[order]), starts) + home[order][starts]
        yield mixed(content + np.uint64(b)), max(1, len(content) - spoiled)


def gathered(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    """A partition's columns as arrays; empties the list, so that the rows aren't held twice."""
    columns = [np.concatenate([b.column(i).to_numpy() for b in batches]) for i in range(batches[0].num_columns)]
    batches.clear()
    return columns


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, the first key leading, and the starts of the groups in it."""
    order = np.lexsort(keys[::-1])
    changed = np.zeros(len(order), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= np.diff(key[order]) != 0
    return order, np.flatnonzero(changed)


def occurring_elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep segment contents of more than one set, with the number of sets."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        content, key, shared = gathered(batches)
        order, starts = groups(content, key, shared)
        content, key, shared = content[order][starts], key[order][starts], shared[order][starts]
        starts = np.flatnonzero(np.diff(content, prepend=content[0] - 1))
        sizes = np.diff(starts, append=len(content))
        sizes = np.repeat(sizes, sizes)
        keep = sizes > 1
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (content, key, shared, sizes)], ["content", "key", "shared", "sets"])


def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each set, the rarest contents among which one must be shared with any similar set."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        content, key, shared, sets = gathered(batches)
        order = np.lexsort((content, sets, shared, key))
        content, key, shared = content[order], key[order], shared[order]
        starts = np.flatnonzero((np.diff(key, prepend=key[0] - 1) != 0) | (np.diff(shared, prepend=shared[0] - 1) != 0))
        sizes = np.diff(starts, append=len(key))
        place = np.arange(len(key)) - np.repeat(starts, sizes)
        keep = place <= np.repeat(sizes, sizes) - (shared >> 1)
        yield pa.RecordBatch.from_arrays([pa.array(content[keep]), pa.array(key[keep])], ["content", "key"])


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each set with the lowest one that holds the same content."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        content, key = gathered(batches)
        order, starts = groups(content)
        lowest = np.repeat(np.minimum.reduceat(key[order], starts), np.diff(starts, append=len(order)))
        pairs = np.unique(np.stack([key[order], lowest], 1), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def connections(sets: list[np.ndarray], second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Similar pairs that connect all sets which similar pairs connect.

    Walks from set to set and compares each only with sets not reached yet. With two blocks (``second`` marks the
    other one) pairs within a block are left to the task that has that block alone.
    """
    sizes = np.array([len(s) for s in sets])
    universe, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    left, two, has = np.arange(len(sets)), bool(second.any() and not second.all()), np.zeros(len(universe), bool)
    elements = flat
    while len(left):
        queue, left, elements = [int(left[0])], left[1:], elements[sizes[left[0]] :]
        while queue and len(left):
            x = queue.pop()
            own = flat[starts[x] : starts[x] + sizes[x]]
            has[own] = True
            common = np.add.reduceat(has[elements], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            has[own] = False
            similar = 100 * common >= SIMILAR * (sizes[left] + sizes[x] - common)
            if two:
                similar &= second[left] != second[x]
            if similar.any():
                for y in left[similar].tolist():
                    yield x, y
                    queue.append(y)
                elements = elements[~np.repeat(similar, sizes[left])]
                left = left[~similar]


def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connections within each pair of blocks; a partition may hold several pairs."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks().sort_by([("family", "ascending"), ("one", "ascending"), ("two", "ascending"), ("key", "ascending")])
    family, one, two, block, key = (table[c].to_numpy() for c in ("family", "one", "two", "block", "key"))
    _, starts = groups(family, one, two)
    for a, b in zip(starts, [*starts[1:], len(key)]):
        texts = table["text"].slice(a, b - a).combine_chunks()
        found = list(connections(shingle_sets(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts), block[a:b] != one[a]))
        x, y = (np.array([pair[i] for pair in found], np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(key[a:b][x]), pa.array(key[a:b][y])], ["a", "b"])


def described(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, key) for every row; equal sets have equal keys."""
    source = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            sets = shingle_sets(batch.column(1))
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_shingles long, key long")


def indexed(docs: DataFrame) -> DataFrame:
    """(content, key, shared): each set's segment contents, copies within a batch once.

    ``shared`` holds twice the number of contents that any similar set has too, plus one for the higher size band.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            rows: list[tuple[np.ndarray, int, int]] = []
            for key, elements in {set_key(s): s for s in shingle_sets(batch.column(1)) if len(s)}.items():
                rows += [(content, key, 2 * shared + i) for i, (content, shared) in enumerate(segments(elements))]
            sizes = [len(r[0]) for r in rows]
            content = np.concatenate([r[0] for r in rows]).view(np.int64) if rows else np.zeros(0, np.int64)
            columns = [content, np.repeat(np.array([r[1] for r in rows], np.int64), sizes), np.repeat(np.array([r[2] for r in rows], np.int32), sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["content", "key", "shared"])

    return docs.mapInArrow(run, "content long, key long, shared int")


def link(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Rows belong together if links lead from one to the other; a link joins two texts whose sets of 5-word
    shingles have a Jaccard similarity of 0.8 at least. ``component_id`` is the smallest id of the group, the
    row itself included. A text of fewer words is one shingle as a whole. Rows without words or text have no
    shingles and are linked with nothing. A missing id stays missing and groups like any other row.
    """
    source = id_and_text(docs, id_col, text_col)
    parts = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = described(source).checkpoint()
    shared = indexed(source).repartition(2 * parts, "content").mapInArrow(occurring_elsewhere, "content long, key long, shared int, sets long")
    index = shared.repartition(parts, "key").mapInArrow(rarest, "content long, key long")
    met = index.repartition(parts, "content").mapInArrow(meetings, "a long, b long")
    families = components(met.distinct().checkpoint())

    keys = rows.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = families.select(F.col("node").alias("key"), F.col("component").alias("family")).join(keys, "key")
    by_size = Window.partitionBy("family").orderBy("n", "key")
    members = members.withColumn("block", F.floor((F.row_number().over(by_size) - 1) / BLOCK)).checkpoint()
    blocks = members.groupBy("family", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    other = blocks.select("family", F.col("block").alias("two"), F.col("least").alias("least_two"))
    pairs = blocks.withColumnRenamed("block", "one").join(other, "family").filter(f"one <= two and 100 * most >= {SIMILAR} * least_two")
    tasks = pairs.select("family", "one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    some, _ = told_apart(source, members)
    texts = some.join(members, "doc_id").select("family", "block", "key", "text")
    compared = texts.join(tasks, ["family", "block"]).repartition(parts, "family", "one", "two").mapInArrow(compare_blocks, "a long, b long")
    linked = components(compared.checkpoint()).withColumnRenamed("node", "key")

    grouped = rows.join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = grouped.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    own = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return grouped.join(smallest, "component", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest id of the group of similar documents it belongs to."""
    return link(documents(spark, folder))
