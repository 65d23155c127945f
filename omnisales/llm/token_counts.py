"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are sums, so a change of the corpus is a small table of differences:
added documents count plus, removed ones minus, and a revised document is its
old version removed and its new one added. The store keeps the differences of
every batch. A batch counts once its commit row is written, and only its first
commit counts, so a batch that fails half way or runs twice changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnisales.llm.byte_pairs import default_vocabulary, library_encoder
from omnisales.llm.corpus import map_texts, read_table
from omnisales.session import work_path

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
COMMITS = "batch_id string, attempt string"


def count_tokens(docs: DataFrame, vocabulary: bytes, tokenizer: str) -> DataFrame:
    """Documents and tokens per source and language under one tokenizer version.

    Null sources and languages are groups of their own; null texts have no
    tokens but count as documents.
    """

    def make() -> Callable[[Any, Any, str | None], Iterator[tuple]]:
        encode = library_encoder(vocabulary)

        def row(source: Any, lang: Any, text: str | None) -> Iterator[tuple]:
            yield source, lang, len(encode(text or ""))

        return row

    schema = pa.schema([("source", pa.string()), ("lang", pa.string()), ("n_tokens", pa.int64())])
    counted = map_texts(docs, ["source", "lang", "text"], "source string, lang string, n_tokens long", schema, make)
    return counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )


def signed_changes(added: DataFrame, removed: DataFrame) -> DataFrame:
    """The difference that added and removed documents make, from ``count_tokens`` of each."""
    minus = removed.withColumns({c: -F.col(c) for c in ("n_docs", "n_tokens")})
    return _summed(added.unionByName(minus))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))


class TokenTotals:
    """Totals in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.changes, self.commits = spark, f"{folder}/changes", f"{folder}/commits"
        spark.createDataFrame([], f"{COMMITS}, {TOTALS}").write.mode("ignore").parquet(self.changes)
        spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(self.commits)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes; returns False, and does nothing, if the batch is there already."""
        if not self.spark.read.schema(COMMITS).parquet(self.commits).where(F.col("batch_id") == batch_id).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        marked = changes.select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), *GROUP, "n_docs", "n_tokens")
        marked.write.mode("append").parquet(self.changes)
        self.spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(self.commits)
        return True

    def read(self) -> DataFrame:
        """Current totals; groups whose documents have all gone are left out."""
        first = self.spark.read.schema(COMMITS).parquet(self.commits).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        changes = self.spark.read.schema(f"{COMMITS}, {TOTALS}").parquet(self.changes)
        return _summed(changes.join(first, ["batch_id", "attempt"], "left_semi")).where("n_docs != 0 or n_tokens != 0")


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents as one batch into fresh totals, and read them."""
    totals = TokenTotals(spark, work_path(spark, "token-totals"))
    documents = read_table(spark, data_dir, "documents")
    totals.commit("initial load", count_tokens(documents, default_vocabulary(), "byte_bpe_50k"))
    return totals.read()
