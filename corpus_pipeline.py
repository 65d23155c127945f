"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it has written, and all but the last return
the columns of the documents table. Rows without id pass the filters that work
by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnisales.llm.byte_pairs import default_vocabulary
from omnisales.llm.corpus import read_table
from omnisales.llm.near_copies import group_near_copies
from omnisales.llm.packing import pack_documents
from omnisales.llm.quality import judge_quality
from omnisales.llm.repeated_passages import drop_repeats
from omnisales.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from omnisales.session import work_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic passages, by a model learned from the labelled ones."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"), ~is_held_out())
    return _without(docs, score_toxicity(docs, model).where("predicted = 1"))


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, judge_quality(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _without(docs, group_near_copies(docs).where("not kept"))


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that stand in an earlier one.

    A document may end up empty. A character that a cut has split goes as a whole.
    """
    cut = drop_repeats(docs, carry=["lang", "source"])
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    whole = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    return cut.withColumn("text", whole).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_junk),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
