"""Log-probabilities of texts under a bigram model kept in a log-frequency Bloom filter.

The filter holds each n-gram of the corpus once for every doubling of its count, so repeated membership probes
read back the count to within a factor of two. Counting is spread over shards by the n-gram's hash, where each
batch of texts appears once with its own totals, so a frequent word is no larger a load than a rare one. A shard
builds its slice of the filter, as large as its n-grams need for a fixed rate of false hits. Workers get a small
filter whole and score texts alone; the n-grams of texts are sent to the slices of a large one.

The exact unigram score is worked out in the shards as well: they know the exact counts and send back, for each
batch of texts, what their words add to every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.corpus import BASE, documents, flat_text, id_and_text, mixed, small_batches, words

FILTER_BYTES = 128 << 20  # of the largest filter that each worker gets whole
PROBES = 8  # for each n-gram and level; one in 2**PROBES unseen n-grams reads as seen
CONTEXT_WEIGHT = 20.0  # how many sightings of a context count as much as the word's overall frequency
END = np.uint64(0x5851F42D4C957F2D)  # the token that ends each text and stands before its first word
MOST_LEVELS = 60


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed tokens of a batch, hashed bigrams that end in them, and each text's number of tokens."""
    hashes, first = words(*flat_text(texts))
    unigrams = np.insert(hashes, first[1:], END)
    sizes = np.diff(first) + 1
    before = np.empty_like(unigrams)
    before[1:] = unigrams[:-1]  # the token before a text's first word is the end of the one above
    before[:1] = END
    return unigrams, mixed(before * BASE + unigrams), sizes


def shard_borders(sorted_hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range of hashes begins in a sorted array, and the end."""
    of = (sorted_hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return np.searchsorted(of, np.arange(shards + 1, dtype=np.uint64))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their total counts, and each entry's place among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64), place


class Slice:
    """A shard's part of the log-frequency Bloom filter."""

    def __init__(self, bits: np.ndarray, probes: int):
        self.bits, self.probes = bits, probes

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray, size: int | None = None) -> Slice:
        """A slice of ``size`` bytes, or of as many as keep false hits at one in 2**PROBES."""
        levels = np.floor(np.log2(counts)).astype(np.int64) + 1
        entries = max(int(levels.sum()), 1)
        size = size or int(entries * PROBES / np.log(2) / 8) + 8
        out = cls(np.zeros(size, np.uint8), int(np.clip(round(np.log(2) * 8 * size / entries), 1, PROBES)))
        for level in range(1, int(levels.max(initial=0)) + 1):
            held = grams[levels >= level]
            for probe in range(out.probes):
                at = out.places(held, level, probe)
                np.bitwise_or.at(out.bits, at >> np.uint64(3), (1 << (at & np.uint64(7)).astype(np.uint8)).astype(np.uint8))
        return out

    def places(self, grams: np.ndarray, level: int, probe: int) -> np.ndarray:
        return mixed(grams + np.uint64((level * 64 + probe) * int(BASE) % 2**64)) % np.uint64(8 * len(self.bits))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """How many doublings of each gram's count the slice holds."""
        levels, left = np.zeros(len(grams), np.uint8), np.arange(len(grams))
        for level in range(1, MOST_LEVELS):
            for probe in range(self.probes):
                at = self.places(grams[left], level, probe)
                left = left[(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            if not len(left):
                break
            levels[left] = level
        return levels

    def counts(self, grams: np.ndarray) -> np.ndarray:
        return level_counts(self.levels(grams))


def level_counts(levels: np.ndarray) -> np.ndarray:
    """About how often a gram was seen: 0, 1, or the middle of the range between two powers of two."""
    return np.where(levels > 1, 1.5 * 2.0 ** (levels.astype(np.int64) - 1) - 0.5, levels)


def filter_counts(slices: list[Slice], grams: np.ndarray) -> np.ndarray:
    """Counts of sorted grams, each from its shard's slice."""
    borders = shard_borders(grams, len(slices))
    return np.concatenate([s.counts(grams[a:b]) for s, a, b in zip(slices, borders, borders[1:])])


def split_counts(source: DataFrame, shards: int) -> DataFrame:
    """For each batch of texts and shard: its distinct words and learned bigrams there, with counts, and which texts hold the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(small_batches(batches)):
            learned = batch.column(2).to_numpy(zero_copy_only=False)
            unigrams, bigrams, sizes = tokens(batch.column(1))
            text = np.repeat(np.arange(len(sizes)), sizes)
            distinct, word = np.unique(unigrams, return_inverse=True)
            counts = np.bincount(word, learned[text], len(distinct)).astype(np.uint32)
            held, times = np.unique(word * len(sizes) + text, return_counts=True)
            holders = np.searchsorted(held, np.arange(len(distinct) + 1) * len(sizes))
            grams, gram_counts = np.unique(bigrams[learned[text]], return_counts=True)
            ids = batch.column(0).to_pylist()
            name = TaskContext.get().partitionId() << 32 | number
            at, gram_at = shard_borders(distinct, shards), shard_borders(grams, shards)
            rows = []
            for s in range(shards):
                a, b, c, d = at[s], at[s + 1], gram_at[s], gram_at[s + 1]
                span = slice(holders[a], holders[b])
                parts = (distinct[a:b], counts[a:b], np.diff(holders[a : b + 1]).astype(np.uint16), (held[span] % len(sizes)).astype(np.uint16), times[span].astype(np.uint32), grams[c:d], gram_counts[c:d].astype(np.uint32))
                rows.append({"shard": s, "batch": name, "ids": ids if s == 0 else [], "texts": len(ids)} | {f"p{i}": p.tobytes() for i, p in enumerate(parts)})
            for first in range(0, shards, 16):
                yield pa.RecordBatch.from_pylist(rows[first : first + 16], schema=kind)

    id_type = source.schema["doc_id"].dataType.simpleString()
    arrow_id = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()
    kind = pa.schema([("shard", pa.int32()), ("batch", pa.int64()), ("ids", pa.list_(arrow_id)), ("texts", pa.int32()), *((f"p{i}", pa.binary()) for i in range(7))])
    return source.mapInArrow(run, f"shard int, batch long, ids array<{id_type}>, texts int, " + ", ".join(f"p{i} binary" for i in range(7)))


def shard_results(rows: DataFrame, shards: int) -> DataFrame:
    """From each shard: what its words add to the texts of every batch, and one row with its slice of the filter and its totals."""
    kinds = (np.uint64, np.uint32, np.uint16, np.uint16, np.uint32, np.uint64, np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_shard: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                row["parts"] = [np.frombuffer(row.pop(f"p{i}"), k) for i, k in enumerate(kinds)]
                by_shard.setdefault(row["shard"], []).append(row)
        for shard, own in by_shard.items():
            distinct, counts, place = add_up(np.concatenate([r["parts"][0] for r in own]), np.concatenate([r["parts"][1] for r in own]))
            first = 0
            for row in own:
                unigrams, _, holders, texts, times, _, _ = row["parts"]
                seen = np.repeat(counts[place[first : first + len(unigrams)]], holders)
                first += len(unigrams)
                added = np.bincount(texts, np.log10(seen + 1.0) * times, row["texts"])
                known = np.bincount(texts, (seen > 0) * times, row["texts"])
                yield pa.RecordBatch.from_pylist([{"batch": row["batch"], "ids": row["ids"], "payload": np.stack([added, known]).tobytes()}], schema=schema(batch))
            grams, gram_counts, _ = add_up(np.concatenate([r["parts"][5] for r in own]), np.concatenate([r["parts"][6] for r in own]))
            learned = counts > 0
            part = Slice.of(np.concatenate([distinct[learned], grams]), np.concatenate([counts[learned], gram_counts]))
            last = {"shard": shard, "payload": part.bits.tobytes(), "probes": part.probes, "distinct": int(learned.sum()), "total": int(counts.sum())}
            yield pa.RecordBatch.from_pylist([last], schema=schema(batch))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        longs = [(n, pa.int64()) for n in ("shard", "probes", "distinct", "total", "batch")]
        return pa.schema([*longs, ("ids", batch.schema.field("ids").type), ("payload", pa.binary())])

    id_type = rows.schema["ids"].dataType.simpleString()
    return rows.repartition(shards, "shard").mapInArrow(run, f"shard long, probes long, distinct long, total long, batch long, ids {id_type}, payload binary")


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the shards' shares of each batch together, a row for each text."""
    sums: dict[int, np.ndarray] = {}
    ids: dict[int, pa.Array] = {}
    for batch in batches:
        for i, (name, payload) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2))):
            share = np.frombuffer(payload.as_buffer(), np.float64).reshape(2, -1)
            sums[name] = sums[name] + share if name in sums else share
            if len(batch.column(1)[i]):
                ids[name] = batch.column(1)[i].values
    for name, (added, known) in sums.items():
        yield pa.RecordBatch.from_arrays([ids[name], pa.array(added), pa.array(known.astype(np.int64))], ["doc_id", "added", "n_known"])


@dataclass
class Model:
    """Scores texts by the counts of their n-grams."""

    total: int  # tokens learned from
    distinct: int

    def scored(self, ids: pa.Array, texts: pa.Array, counts_of: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        """(doc_id, n_tokens, score); ``counts_of`` gives the counts of the batch's distinct n-grams in order."""
        unigrams, bigrams, sizes = tokens(texts)
        grams, place = np.unique(np.concatenate([unigrams, bigrams]), return_inverse=True)
        seen, together = np.split(counts_of(grams)[place], 2)
        before = np.roll(seen, 1)  # the last token is an end, as is the one before the first
        together = np.minimum(together, np.minimum(before, seen))
        alone = np.minimum((seen + 1) / (self.total + self.distinct + 1), 1)
        chance = (together + CONTEXT_WEIGHT * alone) / (before + CONTEXT_WEIGHT)
        scores = np.add.reduceat(np.log10(chance), np.cumsum(sizes) - sizes)
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(scores)], ["doc_id", "n_tokens", "score"])


def scored_by_all(source: DataFrame, slices: DataFrame, shards: int, model: Model) -> DataFrame:
    """Scores from a filter that each worker gets whole."""
    held = {r.shard: (bytes(r.payload), r.probes) for r in slices.collect()}
    shared = source.sparkSession.sparkContext.broadcast([held.get(s, (bytes(8), 1)) for s in range(shards)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [Slice(np.frombuffer(bits, np.uint8), probes) for bits, probes in shared.value]
        for batch in small_batches(batches):
            yield model.scored(batch.column(0), batch.column(1), lambda grams: filter_counts(parts, grams))

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens long, score double")


def scored_in_shards(source: DataFrame, slices: DataFrame, shards: int, model: Model) -> DataFrame:
    """The same scores from a filter of any size: the n-grams of each batch of texts visit the slices."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(small_batches(batches)):
            grams = np.unique(np.concatenate(tokens(batch.column(1))[:2]))
            borders = shard_borders(grams, shards)
            home = (TaskContext.get().partitionId() + number) % shards  # the texts travel with one of the rows
            held = pa.array(np.where(np.arange(shards + 1) > home, batch.num_rows, 0), pa.int32())
            columns = [
                pa.array(range(shards), pa.int64()),
                pa.array([TaskContext.get().partitionId() << 32 | number] * shards, pa.int64()),
                pa.array([0] * shards, pa.int64()),
                pa.array([grams[a:b].tobytes() for a, b in zip(borders, borders[1:])], pa.binary()),
                *(pa.ListArray.from_arrays(held, batch.column(i)) for i in (0, 1)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "batch", "probes", "payload", "ids", "texts"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = []
            for name, probes, payload in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                if name < 0:
                    part = Slice(np.frombuffer(payload.as_buffer(), np.uint8), probes)
                levels.append(b"" if name < 0 else part.levels(np.frombuffer(payload.as_buffer(), np.uint64)).tobytes())
            columns = [batch.column(0), batch.column(1), pa.array(levels, pa.binary()), batch.column(4), batch.column(5)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "batch", "levels", "ids", "texts"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = []
        for batch in batches:
            for i, part in enumerate(batch.column(2)):
                levels.append(part.as_py())
                if len(batch.column(3)[i]):
                    ids, texts = batch.column(3)[i].values, batch.column(4)[i].values
                if len(levels) == shards:
                    counts = level_counts(np.frombuffer(b"".join(levels), np.uint8))
                    yield model.scored(ids, texts, lambda _: counts)
                    levels = []

    id_type = source.schema["doc_id"].dataType.simpleString()
    carried = f"ids array<{id_type}>, texts array<string>"
    asked = source.mapInArrow(ask, f"shard long, batch long, probes long, payload binary, {carried}")
    parts = slices.select("shard", F.lit(-1).cast("long").alias("batch"), "probes", "payload", F.lit(None).cast(f"array<{id_type}>").alias("ids"), F.lit(None).cast("array<string>").alias("texts"))
    dealt = parts.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "batch")  # a slice comes before its questions
    answers = dealt.mapInArrow(answer, f"shard long, batch long, levels binary, {carried}").filter("batch >= 0")
    return answers.repartition(shards, "batch").sortWithinPartitions("batch", "shard").mapInArrow(finish, f"doc_id {id_type}, n_tokens long, score double")


def score(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model learns from the rows for which ``learned`` holds. ``base_score`` is exact: the log10 probability by
    add-one smoothed word frequencies. ``score`` also looks at the word before, with counts from the filter. A filter
    of over ``filter_bytes`` stays in its shards, with the same scores. A missing or empty text is its end token alone. Ids are taken to be unique; a repeated row comes out as often as it is there.
    """
    shards = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    source = id_and_text(docs, id_col, text_col)
    marked = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    results = shard_results(split_counts(marked, shards), shards).checkpoint()
    slices = results.filter("shard IS NOT NULL")
    sizes = slices.select("total", "distinct", F.length("payload").alias("size")).collect()  # a row for each shard
    total, distinct = sum(r.total for r in sizes), sum(r.distinct for r in sizes)
    id_type = source.schema["doc_id"].dataType.simpleString()
    exact = results.filter("shard IS NULL").select("batch", "ids", "payload").repartition(shards, "batch").mapInArrow(summed, f"doc_id {id_type}, added double, n_known long")
    scores = scored_by_all if sum(r.size for r in sizes) <= filter_bytes else scored_in_shards
    scored = scores(source, slices, shards, Model(total, distinct))
    exact = exact.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id")
    base = F.col("added") - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scored.join(exact, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def held_out(id_col: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Rows kept from learning, by a checksum of their id."""
    return F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % folds == fold


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability by word frequencies and under the bigram model, learned from the documents not held out."""
    scored = score(documents(spark, folder), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
