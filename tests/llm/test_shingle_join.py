"""The shingle join against all pairs, on small invented texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

from omnisales.llm import shingle_join


def brute_force(rows: list[tuple[int, str | None]], size: int, similarity: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    least = {d: d for d in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {d: (len(s), least[d]) for d, s in sets.items()}


def edited_copies(seed: int, families: int, copies: int, length: int) -> list[tuple[int, str | None]]:
    """Families of texts in which a few words differ from copy to copy, with odd texts between them."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "a b c", "A b\tc", "a b c d", "É b", "é b", "a\xa0b c"]
    for _ in range(families):
        base = draw.choices(vocabulary, k=draw.randint(length // 3, length))
        for _ in range(copies):
            copy = base[:]
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return list(enumerate(texts, 1))


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_groups_equal_all_pairs(documents):
    rows = edited_copies(1, families=30, copies=8, length=150)
    for size, similarity in ((3, 90), (1, 60)):
        assert result(shingle_join.join_alike(documents(rows), size, similarity)) == brute_force(rows, size, similarity)


def test_a_star_searched_in_parts_gives_the_same_groups(documents, monkeypatch):
    rows = edited_copies(2, families=3, copies=60, length=120)
    monkeypatch.setattr(shingle_join, "STAR", 10)
    assert result(shingle_join.join_alike(documents(rows))) == brute_force(rows, 3, 90)


def test_empty_table_repeated_rows_and_missing_ids(documents):
    assert shingle_join.join_alike(documents([])).count() == 0
    rows = [(7, "a b c d e"), (7, "a b c d e"), (9, "a b c d e"), (None, "a b c d e"), (8, None)]
    found = sorted(shingle_join.join_alike(documents(rows)).collect(), key=str)
    assert [tuple(r) for r in found] == [(7, 3, 7), (7, 3, 7), (8, 0, 8), (9, 3, 7), (None, 3, None)]


def test_occurrences_equal_plain_counts():
    draw = random.Random(3)
    for _ in range(500):
        lists = [sorted(draw.sample(range(30), draw.randint(1, 20))) for _ in range(draw.randint(1, 8))]
        least = draw.randint(1, 8)
        counts = {n: sum(n in numbers for numbers in lists) for n in range(30)}
        assert dict(shingle_join.occurrences(lists, least)) == {n: c for n, c in counts.items() if c >= least}
