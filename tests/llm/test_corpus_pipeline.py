"""The whole pipeline on a small corpus. Its insults and junk are made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from test_text_operators import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def corpus(spark, scratch):
    """Clean texts 0 to 299, of which 3 is nearly 2 and 5 repeats a passage of 4; then toxic texts, junk and odd rows."""
    clean = {i: words(i, 120) for i in range(300)}
    clean[3] = clean[2][:60] + ["changed"] + clean[2][61:]
    clean[5] = clean[5] + clean[4][:60]
    toxic = {i: words(i, 60) + ["zorgface"] * 3 for i in range(1000, 1100)}
    junk = {i: [w + "%%%" for w in words(i, 60)] for i in range(2000, 2010)}
    rows = [(i, " ".join(text), "en", "web", None) for i, text in (clean | toxic | junk).items()]
    rows += [(3000, None, None, None, None), (3001, "", "en", None, 0), (3002, "too short", None, "web", 9)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in (*clean, *toxic)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_stage_drops_what_it_is_for(spark, corpus):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    everything, clean = ids(docs), set(range(300))
    calm = stages["toxicity"](spark, docs, corpus)
    assert ids(calm) == everything - set(range(1000, 1100)) and calm.columns == docs.columns
    assert ids(stages["quality rules"](spark, docs, corpus)) == clean | set(range(1000, 1100))
    assert ids(stages["near copies"](spark, docs, corpus)) == everything - {3}
    cut = {r.doc_id: r for r in stages["repeated passages"](spark, docs.where("doc_id < 300"), corpus).collect()}
    whole = {r.doc_id: r.text for r in docs.where("doc_id < 300").collect()}
    assert cut[4].text == whole[4] and whole[5].startswith(cut[5].text) and len(cut[5].text) < len(whole[5]) - 200
    assert all(r.n_chars == len(r.text) for r in cut.values())

    packed = corpus_pipeline.run(spark, corpus)
    assert ids(packed) == clean - {3}
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("n != end OR n > 1024").isEmpty()


def test_an_empty_corpus_gives_no_sequences(spark, corpus, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    empty = f"{scratch}/empty"
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).isEmpty()
