"""Quality rules whose limits follow each source and language.

Every document gets counts that junk drives up: symbols, repeated lines,
repeated passages, capitals and exclamation marks. Quantile sketches of these
signals, taken per source and language and merged per language, show what is
usual there, and a document far outside the usual range is rejected. Sketches
merge, so no task ever sees more than one part of a large source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnisales.llm.corpus import map_texts, read_table
from omnisales.session import checkpoint

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\v\f"
WINDOW = 5
# How far above the upper quartile each share may lie at least, however alike the other documents are.
MARGINS = {"symbol_share": 0.05, "repeated_line_share": 0.4, "capital_share": 0.2, "exclamation_share": 0.2}
SPREADS = 6.0
# How far a source's limit may lie above its language's. More than that is junk, however common it is in the source.
EXCESS = {"symbol_share": 0.1, "repeated_line_share": 0.2, "capital_share": 0.2, "exclamation_share": 0.2}
# At this many documents a source's own limit counts as much as its language's; the more it has, the more its own counts.
EVEN_WEIGHT = 20


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = reach = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + WINDOW - max(i, reach)
            reach = i + WINDOW
    return covered


def text_signals(text: str | None) -> tuple[int, int, int, int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, words in repeated windows, lines, capitals A to Z, exclamation marks."""
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split at ASCII blanks alone
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(np.count_nonzero(np.frombuffer(data, np.uint8) - ord("A") < 26)),
        text.count("!"),
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and the signals of every document; a null text has no words."""

    def make() -> Callable[..., Iterator[tuple]]:
        def row(doc_id: Any, source: Any, lang: Any, text: str | None) -> Iterator[tuple]:
            yield doc_id, source, lang, *text_signals(text)

        return row

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations"]
    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("lang", pa.string()), *((c, pa.int64()) for c in counts)])
    ddl = "doc_id long, source string, lang string, " + ", ".join(f"{c} long" for c in counts)
    measured = map_texts(docs, ["doc_id", "source", "lang", "text"], ddl, schema, make)
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return measured.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "capital_share": share("n_capitals", "word_chars"),
        "exclamation_share": share("n_exclamations", "n_words"),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    })


def _limit(sketch: str, signal: str) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + F.greatest(SPREADS * (high - low), F.lit(MARGINS[signal]))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """The highest acceptable value of every signal, per ``source`` and ``lang``.

    A source has its own limit, so code or formulas may be usual in one and not
    in another. It can exceed the language's limit only so far, so that a source
    full of junk doesn't make junk usual. The fewer documents a source has, the nearer
    its limit is to its language's.
    Documents that fail the fixed rules don't shape the limits.
    """
    sketches = measured.where("not base_failed").groupBy("source", "lang").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(s).alias(s) for s in MARGINS)
    )
    by_language = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(s).alias(f"{s}_all") for s in MARGINS))
    both = sketches.alias("s").join(by_language.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))

    def limit(signal: str) -> Column:
        usual = _limit(f"{signal}_all", signal)
        own = F.least(_limit(signal, signal), usual + EXCESS[signal])
        return ((F.col("n") * own + EVEN_WEIGHT * usual) / (F.col("n") + EVEN_WEIGHT)).alias(f"{signal}_limit")

    return both.select("s.source", "s.lang", *map(limit, MARGINS))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The signals of every document, ``base_failed``, and ``kept``.

    A document is kept if it passes the fixed rules and no signal is beyond the
    limit of its source and language. Null sources and languages are groups of
    their own. Repeated rows are judged as often as they occur.
    """
    measured = checkpoint(measure(docs))  # a few numbers a document, so that texts are read once
    limits = adaptive_limits(measured).withColumnsRenamed({"source": "_source", "lang": "_lang"})
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang"))
    usual = F.lit(True)
    for signal in MARGINS:
        usual &= F.coalesce(F.col(signal) <= F.col(f"{signal}_limit"), F.lit(True))
    return measured.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & usual).drop("_source", "_lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the adaptive rules."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
