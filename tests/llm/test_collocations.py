"""Collocations against plain counting, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from omnisales.llm import collocations


def brute_force(rows: list[tuple[str | None, str | None]], least: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def invented(seed: int, n: int) -> list[tuple[str | None, str | None]]:
    """Texts of few words with fixed phrases, control characters and letters beyond ASCII."""
    draw = random.Random(seed)
    words = ["a", "B", "c\x01", "c", "\x00", "é", "É", "d\xa0d", "new", "york", "New york City", "in the end of", "x\x01\x01", "z"]
    blanks = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]
    texts = ["".join(draw.choice(words) + draw.choice(blanks) for _ in range(draw.randint(0, 60))) for _ in range(n)]
    return [(draw.choice(["en", "fr", None]), text) for text in texts] + [("en", None), ("en", ""), ("de", " \t")]


def mined(spark, rows, **options):
    table = spark.createDataFrame([(i, lang, text, "x") for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, phrase string")
    return {tuple(r) for r in collocations.mine_collocations(table.repartition(5), **options).collect()}


def test_phrases_equal_plain_counting(spark):
    rows = invented(1, 300)
    want = brute_force(rows, 5, 40)
    assert len(want) > 60 and mined(spark, rows, least=5, top=40) == want


class AllPhrases:
    def holds(self, values: np.ndarray) -> np.ndarray:
        return np.ones(len(values), bool)


def test_a_full_trie_and_vocabulary_change_nothing(monkeypatch):
    rows = invented(2, 300)
    batches = [pa.RecordBatch.from_pylist([{"lang": lang or "und", "text": text} for lang, text in rows[i : i + 10]]) for i in range(0, len(rows), 10)]

    def phrases() -> tuple[Counter, int]:
        runs = [r for b in collocations._count_phrases(AllPhrases(), 3)(iter(batches)) for r in b.to_pylist()]
        sums = Counter()
        for r in runs:
            assert r["phrases"] == sorted(set(r["phrases"]))
            for phrase, n in zip(r["phrases"], r["counts"]):
                sums[phrase] += n
        return sums, len(runs)

    want, once = phrases()
    monkeypatch.setattr(collocations, "TRIE_ENTRIES", 50)
    monkeypatch.setattr(collocations, "CONTAINER_ENTRIES", 3)
    monkeypatch.setattr(collocations, "KNOWN_WORDS", 8)
    found, spilled = phrases()
    assert found == want and spilled > once == 3


def test_empty_tables_give_no_phrases(spark):
    assert mined(spark, []) == mined(spark, [("en", None), (None, "")]) == set()
