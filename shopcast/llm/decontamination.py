"""Benchmark passages inside training documents, found with spaced seeds.

A seed reads the words of a short window through a fixed mask that ignores some
positions, so that a passage with single words replaced still shares seeds with
its benchmark item. Documents and items that meet in a seed are laid over each
other there and compared word by word. Half of an item counts as a copy, and so
does a passage of it, however long the item is. DataFrame functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.corpus import documents
from shopcast.session import checked_broadcast
from shopcast.sources.tables import table

MASKS = ("11101011", "11010111", "101101101011")  # 1: the word must agree
SHORTEST = 4  # words of an item; one with fewer is a phrase that any text may hold
COVERED = 0.5  # share of an item's words that stand in the document at the same distances
PASSAGE = 13  # words of an item that are a copy whatever their share of it
REPLACED = 2  # words at most that differ between them


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, letters and digits only, in any case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(rows: DataFrame, key: str, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """(key, at, seed) for each mask at each word of ``rows`` (key, words)."""
    offsets = sorted({i for mask in masks for i, bit in enumerate(mask) if bit == "1"})
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words") - i, F.lit(0))).alias(f"w{i}") for i in offsets]
    windows = rows.select(key, *shifted).select(key, F.posexplode(F.arrays_zip(*[f"w{i}" for i in offsets])).alias("at", "w"))
    read = []
    for mask in masks:
        chosen = [F.col(f"w.w{i}") for i, bit in enumerate(mask) if bit == "1"]
        read.append(F.when(chosen[-1].isNotNull(), F.xxhash64(F.lit(mask), *chosen)))
    return windows.select(key, "at", F.explode(F.array(*read)).alias("seed")).filter("seed IS NOT NULL")


def holds_passage(same: Column) -> Column:
    """Whether ``PASSAGE`` of the words agree with ``REPLACED`` others between them at most."""
    at = F.array_compact(F.transform(same, lambda x, i: F.when(x, i)))
    lengths = F.zip_with(F.slice(at, PASSAGE, F.size(at)), at, lambda last, first: last - first + 1)
    return F.coalesce(F.exists(lengths, lambda n: n <= PASSAGE + REPLACED), F.lit(False))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(doc_id, item_id, covered, first_word) for each document that holds a benchmark item or a passage of one.

    ``covered`` is the share of the item's words that the document has from ``first_word`` on, at the item's own
    distances (negative ``first_word``: the item's beginning is cut off): 0.5 at least, or less if 13 of them stand
    together with two replaced words between them at most. A document that repeats an
    item gives one row, the best and then first one. Items too short for a mask match as whole sequences of words,
    those under four words and missing or empty texts never. Items with equal ids count as one item with several texts.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    items = benchmark.select(F.col(f"`{item_col}`").alias("item_id"), word_hashes(F.col(f"`{item_text_col}`")).alias("words")).distinct().checkpoint()
    keyed, size = items.withColumn("item", F.struct("item_id", "words")).select("item", "words"), F.size("words")
    item_seeds, masks = seeds(keyed, "item"), MASKS
    short = keyed.filter((size >= SHORTEST) & (size < min(map(len, MASKS))))
    for n in sorted(r.n for r in short.select(size.alias("n")).distinct().collect()):  # a few lengths
        masks += ("1" * n,)
        item_seeds = item_seeds.union(seeds(short.filter(size == n), "item", masks[-1:]))
    item_seeds = item_seeds.select("seed", F.col("item.item_id").alias("item_id"), F.xxhash64("item.words").alias("version"), F.col("at").alias("item_at"))

    words = source.select("doc_id", word_hashes(F.col("text")).alias("words"))
    met = seeds(words, "doc_id", masks).join(checked_broadcast(item_seeds.distinct()), "seed")
    placed = met.select("doc_id", "item_id", "version", (F.col("at") - F.col("item_at")).alias("first_word")).distinct().checkpoint()

    pairs = placed.join(items.withColumn("version", F.xxhash64("words")).select("version", F.col("words").alias("item")).distinct(), "version")
    gathered = pairs.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "first_word", "item")).alias("places")).withColumnRenamed("doc_id", "id")
    beside = source.join(checked_broadcast(gathered.checkpoint()), F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", word_hashes(F.col("text")).alias("words"), "places")
    laid = beside.select("doc_id", "words", F.explode("places").alias("p")).select("doc_id", "p.*", "words")
    skipped = F.greatest(-F.col("first_word"), F.lit(0))
    there = F.slice("words", F.greatest(F.col("first_word"), F.lit(0)) + 1, F.greatest(F.size("item") - skipped, F.lit(0)))
    same = F.zip_with(there, F.slice("item", skipped + 1, F.size("item")), lambda a, b: a.eqNullSafe(b))
    covered = F.size(F.filter(same, lambda x: x)) / F.size("item")
    found = laid.filter((covered >= COVERED) | holds_passage(same)).select("doc_id", "item_id", covered.alias("covered"), "first_word")
    best = F.max(F.struct("covered", (-F.col("first_word")).alias("first"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.covered", (-F.col("best.first")).alias("first_word"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document holds, with how much of it and where."""
    return find_overlaps(documents(spark, folder), table(spark, folder, "benchmark"))
