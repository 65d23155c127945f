"""Find toxic passages with word scores learned from labelled documents.

Each word, and each word beginning, gets its log-odds of standing in a toxic
document, shrunk by a Dirichlet prior that follows its frequency in all
labelled texts. A linear scan then finds every maximal-scoring segment of a
document: toxic words add their log-odds, every other word costs a little. The
chance of such a score in clean text follows an extreme-value distribution that
grows with the text's length, and that turns the segments into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnisales.llm.corpus import map_texts, read_table

STEMS = range(4, 9)
TRAINING_DOCUMENTS = 20_000
LEXICON_SIZE = 20_000
# A term counts only if it stands in this many toxic texts, and in this share of them.
SMALLEST_SUPPORT, SMALLEST_SHARE = 3, 0.01
PRIOR_WEIGHT = 1.0
LEAST_LOG_ODDS = 2.0
COST_PER_WORD = 0.1
KNOWN_WORDS = 500_000


def terms(word: str) -> list[str]:
    """A word in lower case without marks around it, and its beginnings as ``begin*``."""
    word = word.strip("\"'.,;:!?()[]{}<>|*#%&$-_").lower()
    return [word, *(word[:n] + "*" for n in STEMS if n <= len(word))] if word else []


@dataclass
class Segment:
    start: int
    end: int
    score: float


def maximal_segments(hits: Iterable[tuple[int, float]], cost: float) -> list[Segment]:
    """All maximal-scoring segments of a text in one pass.

    ``hits`` are the positions and scores of the words that score above zero;
    all words between them cost ``cost`` each. No segment can be made better by
    growing or shrinking it, and none overlap.
    """
    # Each candidate: start, end, total before it, total at its end, and the last earlier candidate with a lower total before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, place = 0.0, 0
    for at, score in hits:
        before = total - cost * (at - place)
        total, place = before + score, at + 1
        start, j = at, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            start, before = found[j][0], found[j][2]
            link = found[j][4]
            del found[j:]
            j = link
        found.append((start, at + 1, before, total, j))
    return [Segment(start, end, after - before) for start, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Scores of toxic terms, and the extreme-value distribution's ``scale`` and ``decay``."""

    log_odds: dict[str, float]
    scale: float = 1.0
    decay: float = 1.0

    def probability(self, evidence: Any) -> Any:
        """How likely it is that clean text shows no such evidence: a Gumbel distribution."""
        return np.exp(-self.scale * np.exp(-self.decay * np.asarray(evidence)))


class WordScores(dict):
    """The best log-odds among a word's terms; 0 for most words."""

    def __init__(self, log_odds: dict[str, float]):
        super().__init__()
        self.log_odds = log_odds

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = score = max((self.log_odds.get(t, 0.0) for t in terms(word)), default=0.0)
        return score


def toxic_segments(text: str | None, scores: WordScores) -> tuple[list[Segment], int]:
    """The toxic segments of a text, in words, and its number of words."""
    values = [scores[word] for word in (text or "").split()]
    return maximal_segments([(i, v) for i, v in enumerate(values) if v > 0], COST_PER_WORD), len(values)


def evidence(segments: list[Segment], n_words: int) -> float:
    """The segments' total score above what the text's length alone would bring."""
    return sum(s.score for s in segments) - math.log(n_words + 1)


def _term_support(docs: DataFrame) -> DataFrame:
    """In how many toxic and in how many other texts each term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            support = (Counter(), Counter())
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                support[toxic].update({t for word in set((text or "").split()) for t in terms(word)})
            clean, toxic = support
            names = list(clean.keys() | toxic.keys())
            yield pa.RecordBatch.from_pydict(
                {"term": names, "toxic": [toxic[t] for t in names], "clean": [clean[t] for t in names]}
            )

    counted = docs.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train_toxicity(docs: DataFrame, labels: DataFrame, training: Column, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from about ``limit`` labelled documents for which ``training`` holds, picked by a hash of their id.

    Equal texts count once. Rows without a label or an id teach nothing, and
    with no toxic example every text later scores 0.
    """
    known = labels.where(training & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    joined = docs.select("doc_id", "text").join(chosen, "doc_id")
    examples = joined.groupBy(F.md5("text").alias("digest")).agg(F.first("text").alias("text"), F.max("toxic").cast("int").alias("toxic"))
    examples = examples.select("text", "toxic").checkpoint()
    sizes = dict(examples.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return ToxicityModel({})
    least = max(SMALLEST_SUPPORT, math.ceil(SMALLEST_SHARE * n_toxic))
    prior = PRIOR_WEIGHT * (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    odds = lambda seen, n: F.log((F.col(seen) + prior) / (n + PRIOR_WEIGHT - F.col(seen) - prior))
    lexicon = (
        _term_support(examples).where(F.col("toxic") >= least)
        .withColumn("log_odds", odds("toxic", n_toxic) - odds("clean", n_clean))
        .where(F.col("log_odds") >= LEAST_LOG_ODDS).orderBy(F.desc("log_odds"), "term").limit(LEXICON_SIZE)
    )
    model = ToxicityModel({r.term: r.log_odds for r in lexicon.select("term", "log_odds").collect()})
    sample = np.array(segment_evidence(examples.select(F.col("toxic").alias("doc_id"), "text"), model).select("doc_id", "evidence").collect())
    return calibrate(model, sample[:, 1], sample[:, 0] == 1)


def calibrate(model: ToxicityModel, values: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value distribution to labelled evidence by greatest likelihood over a grid."""
    best = (-math.inf, 1.0, 1.0)
    for decay in np.arange(0.2, 2.01, 0.2):
        for middle in np.arange(-8.0, 12.01, 0.25):  # the evidence at which the probability is one half
            scale = math.log(2) * math.exp(decay * middle)
            p = np.clip(ToxicityModel({}, scale, decay).probability(values), 0.001, 0.999)
            fit = float(np.log(np.where(toxic, p, 1 - p)).sum())
            best = max(best, (fit, scale, float(decay)))
    return ToxicityModel(model.log_odds, best[1], best[2])


def segment_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: its toxic segments, in words, and their joint evidence."""

    def make() -> Callable[[Any, str | None], Iterator[tuple]]:
        scores = WordScores(model.log_odds)

        def row(doc_id: Any, text: str | None) -> Iterator[tuple]:
            segments, n_words = toxic_segments(text, scores)
            yield doc_id, evidence(segments, n_words), [(s.start, s.end, s.score) for s in segments]

        return row

    segment = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("evidence", pa.float64()), ("segments", pa.list_(segment))])
    ddl = "doc_id long, evidence double, segments array<struct<start:int,end:int,score:double>>"
    return map_texts(docs, ["doc_id", "text"], ddl, schema, make)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 from one half on) and the toxic ``segments`` of every text.

    Null and empty texts have no segments and score near 0.
    """
    if not model.log_odds:
        score = F.lit(0.0)
    else:
        score = F.exp(-model.scale * F.exp(-model.decay * F.col("evidence")))
    scored = segment_evidence(docs, model).withColumn("score", score)
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "segments")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labelled documents that aren't held out, and score all documents."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_toxicity(documents, labels, ~is_held_out())
    return score_toxicity(documents, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted", "segments")
