"""The stages of the corpus pipeline on the odd sample tables, which hold missing and repeated values."""

from __future__ import annotations

import corpus_pipeline
from shopcast.llm import byte_codec, decontamination, private_data
from shopcast.llm.corpus import documents, tokenizer_file
from shopcast.sources.tables import table


def test_stages_take_effect(spark, odd):
    docs = documents(spark, odd)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
    assert private_data.find(docs).filter("size(spans) > 0").count() == 0
    assert decontamination.find_overlaps(docs, table(spark, odd, "benchmark")).count() == 0
    ranks = tokenizer_file(byte_codec.RANKS)
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    back = coded.select("doc_id", byte_codec.decoded("token_ids", ranks, spark).alias("text"))
    assert docs.select("doc_id", "text").exceptAll(back).count() == 0


def test_empty_table(spark, odd):
    docs = documents(spark, odd).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
    assert docs.count() == 0
