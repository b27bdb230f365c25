"""Each text operator against a plain version of itself or the tokenizer libraries, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopcast.llm import (
    byte_codec,
    decontamination,
    language_model,
    languages,
    licenses,
    members,
    nearest_vectors,
    private_data,
    repeated_passages,
    similar_texts,
    token_counts,
)
from shopcast.llm.corpus import SPLIT_PATTERN, mixed, tokenizer_file

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, key string, id long, flags string"  # the last three clash with inner names


def invented_texts() -> list[str | None]:
    pick = random.Random(4)
    some = ["".join(pick.choices("abcdeiou", k=pick.randint(1, 7))) for _ in range(400)]
    out: list[str | None] = [None, "", " \n\t", "one", "Two words", "a b c d e", "Ünï cödé  　 x", "=" * 700, "ha " * 500]
    passage = pick.choices(some, k=60)
    for _ in range(40):
        text = pick.choices(some, k=pick.randint(5, 150))
        out.append(" ".join(text))
        near = list(text)
        near[pick.randrange(len(near))] = "CHANGED"
        out += [" ".join(near)] * pick.randint(0, 2)
        if pick.random() < 0.3:
            out.append(" ".join([*text[:20], *passage, *text[20:40]]))
    return out


TEXTS = invented_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "k", -i, "f") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_codec_equals_the_library_and_restores_texts(spark, docs, nothing):
    raw = tokenizer_file(byte_codec.RANKS)
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_codec.read_ranks(raw), special_tokens={})
    coded = byte_codec.encode(docs, raw).withColumn("text", byte_codec.decoded("token_ids", raw, spark)).collect()
    assert {r.doc_id: r.token_ids for r in coded} == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in coded} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert byte_codec.encode(nothing, raw).count() == 0


def test_decoding_keeps_characters_that_are_split_between_chunks():
    tokens = {i: bytes([i]) for i in range(256)}
    assert "".join(byte_codec.decode_stream([[b] for b in "aé€😀".encode()], tokens)) == "aé€😀"
    assert "".join(byte_codec.decode_stream([[0xE2], [0x82]], tokens)) == "�"


def test_token_counts_equal_the_library(spark, nothing):
    texts = [*TEXTS, "a<|endoftext|>b"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(rows, tokenizer_file(token_counts.VOCABULARY)).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(nothing, tokenizer_file(token_counts.VOCABULARY)).count() == 0


@pytest.mark.parametrize(
    "text, kind, found",  # all invented
    [
        ("mail jo@shop.example now", "email", "jo@shop.example"),
        ("mail jo (at) shop [dot] example now", "email", "jo (at) shop [dot] example"),
        ("mail jо@shop.example now", "email", "jо@shop.example"),
        ("from 10.0.0.255", "ip", "10.0.0.255"),
        ("card 4111 1111 1111 1111.", "card", "4111 1111 1111 1111"),
        ("call plus one five five five zero one two three four", "phone", "plus one five five five zero one two three four"),
        ("call +1 (555) 010-2030!", "phone", "+1 (555) 010-2030"),
    ],
)
def test_private_data_is_found_where_it_stands(text, kind, found):
    spans = private_data.spans(text)
    assert (kind, found) in {(k, text[s:e]) for k, s, e, _ in spans}
    assert found not in private_data.mask(text)


def test_clean_text_has_no_private_data(docs, nothing):
    assert private_data.spans("He was at home. One dot, 10.0.0.256, 4111 1111 1111 1112 and v1.2.3") == []
    assert private_data.find(docs).filter("size(spans) > 0").count() == 0
    assert private_data.find(docs).count() == len(TEXTS)
    assert private_data.find(nothing).count() == 0


def test_similar_texts_equal_all_pairs(docs, nothing):
    sets = []
    for text in TEXTS:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.link(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_texts.link(nothing).count() == 0


def test_removed_passages_equal_all_windows(docs, nothing):
    length, data = 40, [(t or "").encode() for t in TEXTS]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    want = {}
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - length + 1):
            if seen[b[at : at + length]] > 1:
                gone[at : at + length] = True
        want[i] = (len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(x for x, g in zip(b, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove(docs, length).collect()}
    assert got == want
    assert repeated_passages.remove(nothing).count() == 0


def test_texts_with_half_a_hash_in_common_are_kept(spark):
    passage = " ".join(f"{i * i} is the square of {i}," for i in range(10, 40))[:192]
    texts = [f"{passage}{i:08d}" for i in (185743, 18200)]  # the upper halves of their hashes are equal
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in repeated_passages.remove(rows, 200).collect()] == [0, 0]


def test_language_model_base_is_exact_and_context_helps(docs, nothing):
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 3 for w in [*words(t), "\n"])
    total = sum(counts.values())
    scored = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 3 != 0, filter_bytes=1 << 20).collect()}
    assert len(scored) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        tokens = [*words(text), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        row = scored[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(base)
        assert row.score <= 0
    assert sum(r.score for r in scored.values()) > sum(r.base_score for r in scored.values())
    assert language_model.score(nothing, F.lit(True), filter_bytes=1 << 20).count() == 0


def test_scores_do_not_depend_on_where_the_filter_is(docs):
    whole, in_shards = ({r.doc_id: r.score for r in language_model.score(docs, F.col("doc_id") % 3 != 0, filter_bytes=n).collect()} for n in (1 << 20, 256))
    assert len(whole) == len(TEXTS)
    assert in_shards == pytest.approx(whole)


def test_filter_grows_with_what_it_holds():
    for n in (1000, 100_000):
        part = language_model.Slice.of(mixed(np.arange(n)), np.ones(n, np.int64))
        assert np.mean(part.counts(mixed(np.arange(n, 2 * n))) > 0) < 2 / 2**language_model.PROBES


def test_filter_reads_counts_back_within_a_factor_of_two():
    grams = mixed(np.arange(1, 2001))
    counts = np.arange(1, 2001) % 50 + 1
    read = language_model.Slice.of(grams, counts, 1 << 16).counts(grams)
    assert (read >= counts / 2).all()
    assert np.mean(read <= counts * 2) > 0.95


def test_benchmark_items_are_found_with_replaced_words(spark, nothing):
    pick = random.Random(8)
    some = ["".join(pick.choices("abcdeiou", k=6)) for _ in range(3000)]
    items = [pick.choices(some, k=30) for _ in range(5)]
    changed = [w if i % 10 != 9 else "other" for i, w in enumerate(items[1])]
    texts = [" ".join(pick.choices(some, k=50) + item + pick.choices(some, k=9)) for item in (items[0], changed, [])] + [None, "", "short"]
    rows = spark.createDataFrame([(i, t, "k", 0, "f") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "few words")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): (r.covered, r.first_word) for r in decontamination.find_overlaps(rows, benchmark).collect()}
    assert found == {(0, 0): (1.0, 50), (1, 1): (0.9, 50)}
    assert decontamination.find_overlaps(nothing, benchmark).count() == 0
    assert decontamination.find_overlaps(rows, benchmark.limit(0)).count() == 0


def test_passages_of_long_benchmark_items_are_found(spark):
    pick = random.Random(9)
    some = ["".join(pick.choices("abcdeiou", k=6)) for _ in range(3000)]
    item = pick.choices(some, k=59)
    part, few = item[20:45], item[20:31]
    split = item[:20] + ["put", "in"] + item[20:40] + ["and", "again"] + item[40:]
    texts = [" ".join(pick.choices(some, k=40) + x + pick.choices(some, k=40)) for x in (part, split, few, [])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = {r.doc_id: r.covered for r in decontamination.find_overlaps(rows, benchmark).collect()}
    assert found.keys() == {0, 1}
    assert found[0] == pytest.approx(25 / 59)


def test_short_benchmark_items_match_whole(spark):
    texts = ["before it one two three four five six seven and after", "one two three four five six", "a b c", "so one two x four five six seven"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "One, two, three: four five six seven!"), (2, "two three four five"), (3, "a b c")], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.covered, r.first_word) for r in decontamination.find_overlaps(rows, benchmark).collect()}
    assert found == {(0, 1, 1.0, 2), (0, 2, 1.0, 3), (1, 2, 1.0, 1)}


def test_vectors_of_many_lengths(spark):
    vectors = [(100 * n + i, [float(i + 1)] * n) for n in range(1, 41) for i in range(3)]
    rows = nearest_vectors.quantised(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.rank): r.vec_id for r in nearest_vectors.search(rows, rows.filter("vec_id % 100 = 0")).collect()}
    assert got == {(100 * n, rank): 100 * n + i for n in range(1, 41) for rank, i in ((1, 2), (2, 1))}


def test_long_numbers_in_addresses():
    assert [k for k, *_ in private_data.spans("0" * 5000 + ".1.1.1")] == ["ip"]  # made up
    assert private_data.spans("9" * 5000 + ".1.1.1 and 1.1.1." + "0" * 4999 + "256") == []


def test_nearest_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in pick.normal(size=6)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)] + [(400, None), (401, []), (402, [float("nan")] * 6), (403, [1.0, None] * 3)]
    rows = nearest_vectors.quantised(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_vectors.search(rows, rows.filter("vec_id % 10 = 0")).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors[:340]}
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == want
    assert nearest_vectors.search(rows.limit(0), rows.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, nothing):
    pick = random.Random(6)
    parts = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ein", "ung", "er"], "xc": ["eau", "oux", "que", "ment"]}
    text = lambda lang: " ".join("".join(pick.choices(parts[lang], k=pick.randint(1, 4))) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate([*parts] * 60)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(i, text(lang), lang) for i, lang in enumerate([*parts] * 10)]
    texts += [(90, None, "und"), (91, "", "und"), (92, "12 + 34 !", "und"), (93, " ".join("".join(pick.choices("жзийклмнопрст", k=6)) for _ in range(200)), None)]
    texts += [(94, " ".join("".join(pick.choices("жзийклмнопрст", k=6)) for _ in range(9)), None), (95, "kato", "xa")]
    found = spark.createDataFrame(texts, "doc_id long, text string, lang string").withColumn("found", languages.language(F.col("text"), model, spark)).collect()
    assert all(r.found.lang_pred == r.lang for r in found if r.lang)
    assert {r.doc_id for r in found if r.found.rejected} == {90, 91, 92, 93, 94}
    assert all(0 <= r.found.score <= 1 for r in found)
    assert languages.fit(nothing.withColumn("lang", F.lit("xa"))).languages == ["und"]


def test_license_statements(spark, docs, nothing):
    notice = licenses.TEMPLATES["mit-notice"]
    texts = ["word " * 40 + "Released under the MIT License." + " word" * 9, notice.upper(), "the license of my car", None, ""]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.contained, r.first_word) for r in found} == {(0, "mit", 1.0, 40), (1, "mit-notice", 1.0, 0)}
    assert licenses.scan(docs).count() == licenses.scan(nothing).count() == 0


def test_every_notice_is_found_at_the_end_of_a_text(spark):
    texts = [(name, "some words before it. " * 9 + notice + ".") for name, notice in licenses.TEMPLATES.items()]
    found = {(r.doc_id, r.license) for r in licenses.scan(spark.createDataFrame(texts, "doc_id string, text string")).collect()}
    assert {(name, name) for name in licenses.TEMPLATES} <= found
    assert ("all-rights-reserved", "all-rights-reserved") in found
    openings = ["This program is free software: you can redistribute it and/or modify it ", "This library is free software; you may use it "]
    gnu = [(name, start + licenses.TEMPLATES[name]) for name in ("gpl-notice", "lgpl-notice", "agpl-notice") for start in openings]
    found = [(r.doc_id, r.license) for r in licenses.scan(spark.createDataFrame(gnu, "doc_id string, text string")).collect()]
    assert sorted(found) == sorted((name, name) for name, _ in gnu)


def test_licenses_equal_all_windows(spark):
    """Notices with words replaced, cut off or doubled, against the share of shingles in every stretch of the text."""
    pick, texts = random.Random(8), []
    plain = {name: re.findall("[a-z0-9]+", notice.lower()) for name, notice in licenses.TEMPLATES.items()}
    for name in sorted(plain) * 6:
        words = plain[name].copy()
        for _ in range(pick.randrange(3)):
            words[pick.randrange(len(words))] = "changed"
        around = lambda: [f"w{pick.randrange(999)}" for _ in range(pick.randrange(60))]
        texts.append(" ".join([*around(), *words[: pick.choice([None, -1, -2])], *around(), *words, *around()]))
    want = set()
    for i, text in enumerate(texts):
        words = text.split()
        for name, notice in plain.items():
            n = min(5, len(notice))
            own = {tuple(notice[j : j + n]) for j in range(len(notice) - n + 1)}
            here = [tuple(words[j : j + n]) for j in range(len(words) - n + 1)]
            if any(len(own & set(here[j : j + len(own)])) >= 0.8 * len(own) for j in range(len(here))):
                want.add((i, name))
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} >= want
    assert {(r.doc_id, r.license) for r in got if r.contained == 1} <= want


def test_templates_that_need_too_many_bands_are_refused():
    with pytest.raises(ValueError, match="bands"):
        licenses.bands_needed(np.arange(1, 30, dtype=np.uint64), np.ones(4, np.uint64), 32)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    known = [(-1, "Write to ann@example.org, +44 20 7946 0958 or bob at example dot org; card 4111 1111 1111 1111 at 10.0.0.1 or 10.0.0.999")]  # made up
    docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(known, "doc_id long, text string")).write.parquet(f"{path}/documents.parquet")
    return path


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_digests_of_coded_documents(spark, folder):
    library = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_codec.read_ranks(tokenizer_file(byte_codec.RANKS)), special_tokens={})
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:4] for r in byte_codec.coded_documents(spark, folder).collect()}
    ids = {i: library.encode_ordinary(text) for i, text in texts.items()}
    assert got == {i: (len(ids[i]), sha(",".join(map(str, ids[i])).encode()), sha(text.encode())) for i, text in texts.items()}


def test_digests_of_documents_without_repeats(spark, folder):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    windows = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    want = {}
    for doc_id, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if windows[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        want[doc_id] = (len(t), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(b for b, out in zip(t, gone) if not out)))
    assert {r.doc_id: tuple(r)[1:5] for r in repeated_passages.documents_without_repeats(spark, folder).collect()} == want


def test_digests_of_private_data(spark, folder):
    rows = {r.doc_id: r for r in private_data.private_data_in_documents(spark, folder).collect()}
    known = rows.pop(-1)
    assert (known.n_email, known.n_ip, known.n_card, known.n_phone) == (1, 1, 1, 1)
    text = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id = -1").first().text
    place = lambda kind, found: f"{kind}:{text.index(found)}:{text.index(found) + len(found)}"
    base = [place("email", "ann@example.org"), place("ip", "10.0.0.1"), place("card", "4111 1111 1111 1111"), place("phone", "+44 20 7946 0958")]
    assert known.base_sha256 == sha(",".join(base).encode())
    assert known.spans.split(",") == [base[0], place("email", "bob at example dot org"), *base[1:]]
    assert {(r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256, r.spans) for r in rows.values()} == {(0, 0, 0, 0, sha(b""), "")}


def test_very_long_texts(spark):
    """A text of some megabytes, of one word without a blank and of many, beside an empty one."""
    words = " ".join(f"w{i * i % 99991}" for i in range(400_000))
    big = spark.createDataFrame([(1, "x" * 3_000_000), (2, words), (3, "")], "doc_id long, text string")
    assert {r.doc_id: len(r.spans) for r in private_data.find(big).collect()} == {1: 0, 2: 0, 3: 0}
    ranks = tokenizer_file(byte_codec.RANKS)
    back = byte_codec.encode(big, ranks).select("doc_id", byte_codec.decoded("token_ids", ranks, spark).alias("text"))
    assert back.join(big, ["doc_id", "text"]).count() == 3
    assert licenses.scan(big).count() == 0


def test_shortened_notices_are_not_missed(spark):
    pick = random.Random(5)
    notice = licenses.TEMPLATES["cc0-notice"].split()[:-1]  # 5 of 6 shingles
    texts = [" ".join([*(f"w{pick.randrange(10**6)}" for _ in range(40)), *notice, *(f"w{pick.randrange(10**6)}" for _ in range(40))]) for _ in range(40_000)]
    known, missed = licenses.Templates(licenses.TEMPLATES), 0
    for first in range(0, len(texts), 10_000):
        hashes, rows = licenses.text_words(pa.array(texts[first : first + 10_000]))
        found = {n: licenses.shingles(hashes, n) for n in {licenses.SHINGLE, *known.lengths}}
        spans = [(a, b) for i, a, b in known.candidates(found) if known.names[i] == "cc0-notice"]
        whole = {int(r) for a, b in spans for r in [np.searchsorted(rows, (a + b) // 2, "right") - 1] if a <= rows[r] + 40 and rows[r] + 45 <= b}
        missed += 10_000 - len(whole)
    assert missed <= 4  # one in 10,000


def test_levels_find_what_all_pairs_find():
    """Keys that often begin alike or are equal, added in arrays of any size, against comparing all with all."""
    pick = np.random.default_rng(11)
    for _ in range(30):
        n = int(pick.integers(1, 300))
        keys = pick.integers(0, 40, n).astype(np.uint64) << np.uint64(32) | pick.integers(0, 3, n).astype(np.uint64)
        rest = pick.integers(0, 3, n).astype(np.uint32)
        family = repeated_passages.Family(n)
        cuts = np.sort(pick.integers(0, n + 1, int(pick.integers(0, 9))))
        for a, b in zip([0, *cuts], [*cuts, n]):
            family.add(keys[a:b], rest[a:b])
        equal = (keys[:, None] == keys) & (rest[:, None] == rest)
        alike = (keys[:, None] >> np.uint64(32) == keys >> np.uint64(32)) & ~equal
        flags = family.found()
        assert ((flags & repeated_passages.REPEATED > 0) == (equal.sum(1) > 1)).all()
        shown = ~family.copy
        assert (equal[:, shown].sum(1) == 1).all()  # one of each
        assert ((flags & repeated_passages.OPEN > 0)[shown] == alike.any(1)[shown]).all()
        assert len(family.levels) < 12


def test_rows_are_told_apart_by_id(spark, monkeypatch):
    rows = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("_page_"), F.lit("y").alias("text"))
    for few in (spark.range(1, 5000, 7), spark.range(0), spark.range(3).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))):
        ids = few.withColumnRenamed("id", "doc_id")
        chosen = {r.doc_id for r in ids.collect()}
        some, others = members.told_apart(rows, ids)
        assert some.columns == others.columns == rows.columns
        assert chosen <= {r.doc_id for r in some.collect()}
        assert some.count() <= len(chosen) + 300 and some.count() + others.count() == 5000
        left = [r.doc_id for r in members.without(rows, ids).collect()]
        assert len(left) == 5000 - len(chosen) and not chosen & set(left)
    monkeypatch.setattr(members, "MOST_BITS", 1 << 15)  # too few bits: more rows are let through, none is lost
    assert members.without(rows, spark.range(4000).withColumnRenamed("id", "doc_id")).count() == 1001
