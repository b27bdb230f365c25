"""The language of a text by its nearest centroid.

A text becomes a vector of TF-IDF weighted byte trigrams. Each language has
several centroids, clustered from labelled examples, so that it may hold texts
of several kinds. The nearest centroid by cosine names the language; a text
farther from all of them than texts of these languages are is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.corpus import LOWER, documents, flat_text, small_batches

SIZE = 1 << 12  # buckets for trigrams
CENTROIDS = 4  # for each language
EXAMPLES = 400  # labelled texts of each language that fit the centroids; the driver holds their vectors
NEAREST_SHARE = 0.25  # of the median similarity of a language's examples: texts below it are rejected
FULL_TRIGRAMS = 100  # different ones; a shorter text shares less with any centroid, so less is asked of it
UNKNOWN = "und"

LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def vectors(texts: pa.Array) -> np.ndarray:
    """Trigram counts by text, damped by their logarithm; anything but letters counts as a space."""
    data, borders = flat_text(texts)
    letters = LETTERS[data].astype(np.uint32)
    out = np.zeros((len(texts), SIZE), np.float32)
    if len(letters) > 2:
        grams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
        for i, (a, b) in enumerate(zip(borders, borders[1:])):
            if b - a > 2:
                out[i] = np.bincount(grams[a : b - 2], minlength=SIZE)
    blank = int(np.uint32(0x202020) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) >> 20
    out[:, blank] = 0
    return np.log1p(out, out=out)


def unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


@dataclass
class Model:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    nearest: np.ndarray  # the least similarity to each centroid that isn't rejected
    idf: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine with the nearest centroid and whether that is too far."""
        similar = unit(counts * self.idf) @ self.centroids.T
        best = similar.argmax(1)
        score = np.clip(similar[np.arange(len(best)), best], 0, 1)
        far = score < self.nearest[best] * np.minimum(1, (counts > 0).sum(1) / FULL_TRIGRAMS) ** 2
        return [self.languages[i] for i in best], score.astype(np.float64), far


def clustered(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from rows picked far apart."""
    chosen = [0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int((rows @ rows[chosen].T).max(1).argmin()))
    centroids = rows[chosen]
    for _ in range(8):
        nearest = (rows @ centroids.T).argmax(1)
        centroids = unit(np.stack([rows[nearest == i].sum(0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))]))
    return centroids


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", examples: int = EXAMPLES) -> Model:
    """Learn from about ``examples`` rows of each language, picked by a hash of the text; rows without either column's value or letters
    are left out. Without any examples the model calls every text 'und' and rejects none that has letters."""
    usable = labelled.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    usable = usable.filter(F.col("lang").isNotNull() & has_letters("text"))
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}  # a row for each language
    if not counts:
        return Model([UNKNOWN], np.zeros((1, SIZE), np.float32), np.zeros(1), np.zeros(SIZE, np.float32))
    pick = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.lit(0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, int(1_000_000 * min(1, examples / n)) + 1).otherwise(share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.astype(np.float16).tobytes() for row in vectors(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["lang", "counts"])

    rows = usable.filter(pick < share).mapInArrow(run, "lang string, counts binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.counts)))
    seen = np.stack([np.frombuffer(r.counts, np.float16) for r in rows]).astype(np.float32)
    idf = np.log((1 + len(rows)) / (1 + (seen > 0).sum(0))).astype(np.float32) + np.float32(0.1)
    weighted = unit(seen * idf)
    names, centroids, nearest = [], [], []
    for lang in sorted({r.lang for r in rows}):
        own = weighted[[i for i, r in enumerate(rows) if r.lang == lang]]
        found = clustered(own, CENTROIDS)
        names += [lang] * len(found)
        centroids.append(found)
        nearest += [NEAREST_SHARE * float(np.median((own @ found.T).max(1)))] * len(found)
    return Model(names, np.concatenate(centroids), np.array(nearest), idf)


def has_letters(text: Column | str) -> Column:
    return F.coalesce((F.col(text) if isinstance(text, str) else text).rlike(r"\p{L}"), F.lit(False))


def language(text: Column, model: Model, spark: SparkSession) -> Column:
    """A struct (lang_pred, score, rejected) for a text column.

    A text that is missing, empty or without letters is 'und', with score 0, and rejected. The similarity asked of a
    short text falls with the square of its number of different trigrams.
    """
    shared = spark.sparkContext.broadcast(model)  # CENTROIDS vectors for each language

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def run(column: pa.Array) -> pa.Array:
        langs, scores, rejected = [], [], []
        for batch in small_batches([pa.RecordBatch.from_arrays([column, column], ["id", "text"])]):
            for first in range(0, batch.num_rows, 1000):
                texts = batch.column(1).slice(first, 1000)
                names, near, far = shared.value.predict(vectors(texts))
                empty = np.diff(flat_text(texts)[1]) == 0
                langs += [UNKNOWN if e else name for name, e in zip(names, empty)]
                scores.append(np.where(empty, 0.0, near))
                rejected.append(far | empty)
        columns = [pa.array(langs, pa.string()), *(pa.array(np.concatenate([np.zeros(0, k), *x])) for k, x in ((np.float64, scores), (bool, rejected)))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    return run(F.when(has_letters(text), text).otherwise(""))


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Rows kept from learning, by a checksum of their id."""
    return F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language, learned from the labels of the documents that aren't held out."""
    docs = documents(spark, folder)
    model = fit(docs.filter(~held_out()))
    found = docs.select("doc_id", language(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), "found.lang_pred", "found.score", "found.rejected")
