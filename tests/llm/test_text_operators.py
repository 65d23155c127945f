"""Text operators against brute force, exact round trips and other libraries, on small invented texts."""

from __future__ import annotations

import random
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from omnisales.llm import byte_pairs, fingerprints, fluency, near_copies, packing, quality, repeated_passages, suffix_arrays, token_counts, toxicity
from omnisales.session import checkpoint

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "r", "st", "v", "")]


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def odd_texts() -> list[tuple[int, str | None]]:
    base = words(1, 300)
    near = base[:]
    near[50] = "changed"
    return [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, None), (5, ""), (6, " \n"), (7, "é one"),
            (8, " ".join(words(2, 9000))), (9, "a" * 5000), (10, " ".join(words(3, 60) + base[100:160]))]


def test_ids_match_the_tokenizer_library_and_decode_to_the_text(documents, vocabulary):
    ranks = byte_pairs.parse_ranks(vocabulary)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    rows = odd_texts() + [(100 + i, "".join(draw.choices("ab  \n\t'sé日1½\x1c\xa0🎉.|", k=i % 40))) for i in range(400)]
    encoded = byte_pairs.encode_texts(documents(rows), vocabulary)
    ids, texts = {r.doc_id: r.ids for r in encoded.collect()}, dict(rows)
    assert ids == {d: library.encode_ordinary(t or "") for d, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_pairs.decode_ids(encoded, vocabulary).collect()} == {d: t or "" for d, t in texts.items()}


def test_long_blank_runs_encode_alike_everywhere(documents, vocabulary):
    text = "a" + " " * 2_000_000 + "b"
    ids = byte_pairs.library_encoder(vocabulary)(text)
    assert ids == byte_pairs.encode_texts(documents([(1, text)]), vocabulary).first().ids
    assert byte_pairs.decode(ids, {rank: token for token, rank in byte_pairs.parse_ranks(vocabulary).items()}).decode() == text
    packed = packing.pack_documents(documents([(1, text)]), vocabulary).agg(F.sum("length")).first()[0]
    assert packed == len(ids) + 1 and token_counts.count_tokens(documents([(1, text)]), vocabulary, "v").count() == 1


def test_packed_pieces_fill_sequences_without_gaps(documents, vocabulary):
    rows = packing.pack_documents(documents(odd_texts()), vocabulary, length=64).collect()
    by_sequence, by_document = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(places)] == [0, *ends[:-1]]
    assert len(by_document) == 10 and all(n == 64 for p in by_document.values() for piece, _, n in p if piece)


def test_best_fit_takes_the_tightest_open_sequence():
    sizes = sorted((random.Random(5).randint(1, 50) for _ in range(500)), reverse=True)
    rooms: list[int] = []
    for size, (sequence, offset) in zip(sizes, packing.pack_decreasing(iter(sizes), 50)):
        fitting = [room for room in rooms if room >= size]
        assert 50 - offset == (min(fitting) if fitting else 50)
        if not fitting:
            rooms.append(50)
        assert rooms[sequence] == 50 - offset
        rooms[sequence] -= size


def test_token_totals_follow_changes_and_ignore_repeated_batches(spark, documents, vocabulary, scratch):
    count = lambda rows: token_counts.count_tokens(documents(rows), vocabulary, "v1")
    totals = token_counts.TokenTotals(spark, scratch)
    assert totals.commit("a", count([(1, "one two"), (2, None), (3, "three")]))
    change = token_counts.signed_changes(count([(1, "one two three four")]), count([(1, "one two"), (3, "three")]))
    assert totals.commit("b", change) and not totals.commit("b", change)
    want = count([(1, "one two three four"), (2, None)])
    assert totals.read().collect() == want.collect()


def test_suffix_arrays_equal_sorted_suffixes():
    draw = np.random.default_rng(0)
    for _ in range(500):
        text = draw.integers(0, draw.integers(1, 6), draw.integers(0, 60)).astype(np.uint8)
        data = text.tobytes()
        assert suffix_arrays.suffix_array(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_repeated_passages_equal_brute_force(documents):
    rows, seen, want = odd_texts(), set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        want[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.drop_repeats(documents(rows)).collect()} == want


def test_near_copies_equal_all_pairs(documents):
    rows = odd_texts()
    for i in range(60):  # a chain of edits, so that its ends are linked only through the middle
        text = words(9, 80)
        text[:i] = words(100 + i, i)
        rows.append((20 + i, " ".join(text)))
    sets = {d: set(zip(w, w[1:])) for d, t in rows if len(w := (t or "").split()) > 1}
    group = {d: d for d, _ in rows}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    found = near_copies.group_near_copies(documents(rows), size=2).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_near_copies_are_the_same_in_small_blocks(documents, monkeypatch):
    """Copies that fill many buckets, some documents that only resemble them, and one that only a few copies link."""
    base, rows = words(5, 120), []
    for i in range(90):
        text = base[:]
        for at in random.Random(i).sample(range(120), 2 if i < 60 else 3 + i % 9):
            text[at] = f"w{i}x{at}"
        rows.append((i, " ".join(text)))
    whole = {r.doc_id: r.component_id for r in near_copies.group_near_copies(documents(rows), size=2).collect()}
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    assert {r.doc_id: r.component_id for r in near_copies.group_near_copies(documents(rows), size=2).collect()} == whole
    sets = {d: set(zip(w, w[1:])) for d, t in rows if (w := t.split())}
    group = {d: d for d in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    assert whole == group and 1 < len(set(group.values())) < 30


def test_copies_in_many_buckets_are_compared_with_strangers_once(spark):
    n, buckets = 3 * near_copies.BLOCK, 20
    banded = spark.range(n + 2).selectExpr("id as doc_id", f"explode(sequence(1L, {buckets}L)) as key")
    grouped = spark.range(1, n).selectExpr("id as doc_id", "0L as component_id")
    placed = near_copies.place_in_blocks(banded, grouped).groupBy("doc_id").count()
    rows = {r["doc_id"]: r["count"] for r in placed.collect()}
    assert len(rows) == n + 2 and all(rows[d] == 1 for d in range(n)) and rows[n] == rows[n + 1] == 3 + buckets


def test_a_low_estimate_leaves_the_decision_to_the_full_sets():
    a = np.zeros(near_copies.BANDS * near_copies.BAND_VALUES, np.uint8)
    b = a.copy()
    b[int(0.69 * len(b)) :] = 1
    both = {"block": [1, 1], "band": [0, 0], "side": [0, 0], "group": [1, 2], "doc_id": [1, 2], "signature": [a.tobytes(), b.tobytes()]}
    lowest = near_copies.SIMILARITY / 100 - near_copies.ESTIMATE_SLACK
    found = [r for batch in near_copies._compare_blocks(lowest, iter([pa.RecordBatch.from_pydict(both)])) for r in batch.to_pylist()]
    assert [(r["doc_id"], r["partners"]) for r in found] == [(1, [2]), (2, [])]


def test_quality_counts_and_limits(documents):
    text = "a b c d e f\na b c d e f\n\n#x !"
    assert quality.text_signals(text)[:5] == (14, 15, 1, 1, 12)
    clean = [(i, " ".join(words(i, 50))) for i in range(150)]
    junk = [(1000, " ".join(w + "%%%" for w in words(1000, 50))), (1001, None)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(documents(clean + junk).drop("kept")).collect()}
    assert not kept[1000] and not kept[1001] and all(kept[i] for i in range(150))


def test_a_source_may_have_more_symbols_than_its_language_but_not_junk(documents):
    """The junk is made up for the test."""
    plain = [(i, " ".join(words(i, 50))) for i in range(1000)]
    formulas = [(i, " ".join(words(i, 36) + [w + "|" for w in words(-i, 14)])) for i in range(1000, 1150)]
    junk = [(i, " ".join(w + "%%%" for w in words(i, 50))) for i in range(2000, 2150)]
    source = F.when(F.col("doc_id") < 1000, "plain").when(F.col("doc_id") < 2000, "formulas").otherwise("junk")
    docs = documents(plain + formulas + junk).drop("kept").withColumn("source", source)
    assert {r.doc_id for r in quality.judge_quality(docs).where("kept").collect()} == set(range(1150))


def test_toxic_words_are_found_in_held_out_texts(spark, documents):
    """The insults are made up for the test."""
    rows = [(i, " ".join(words(i, 60) + (["zorgface"] * 2 if i % 4 == 0 else []))) for i in range(400)] + [(999, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    held_out = toxicity.is_held_out()
    model = toxicity.train_toxicity(documents(rows), labels, ~held_out)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents(rows), model).collect()}
    assert found == {i: int(i % 4 == 0) for i in range(400)} | {999: 0}


def learn_fluency(encoded, vocabulary):
    tree = fluency.token_tree(fluency.count_tokens(encoded, vocabulary))
    return tree, fluency.train_network(encoded, tree)


def test_token_prediction_prefers_text_in_order(documents, vocabulary):
    rows = [(i, "kan lor mist rev ten kar " * 200) for i in range(20)] + [(50, None)]
    shuffled = random.Random(1).sample(rows[0][1].split(), 1200)
    encode = lambda r: fluency.encode_tokens(documents(r), vocabulary)
    model = learn_fluency(encode(rows), vocabulary)
    scores = {r.doc_id: r for r in fluency.score_fluency(encode(rows + [(60, " ".join(shuffled))]), *model).collect()}
    assert scores[0].mean > scores[60].mean and scores[50].mean is None and scores[50].log_probability == 0


def test_scores_do_not_depend_on_partitions(documents, vocabulary, monkeypatch):
    monkeypatch.setattr(fluency, "SHARD_DOCUMENTS", 20)
    rows = odd_texts() + [(100 + i, " ".join(words(i, 300))) for i in range(50)]

    def scores(partitions: int) -> dict[int, float]:
        encoded = fluency.encode_tokens(documents(rows).repartition(partitions), vocabulary)
        encoded = checkpoint(fluency.deal_to_shards(encoded, len(rows)))
        assert encoded.select("shard").distinct().count() == 3
        return {r.doc_id: r.log_probability for r in fluency.score_fluency(encoded, *learn_fluency(encoded, vocabulary)).collect()}

    one, eight = scores(1), scores(8)
    assert one.keys() == eight.keys() and all(abs(one[d] - eight[d]) <= 1e-4 * abs(one[d]) for d in one)


def test_neighbours_tell_rare_words_of_one_ending_apart(documents, vocabulary):
    filler = " ".join(f"{a}{b} " * 30 for a in "bcdfghjklm" for b in "aeiouwxyzt")  # a hundred words that are more frequent
    rows = [(i, filler + "red green mostly blue white " + "cold warm ghostly wet dry ") for i in range(20)]
    encode = lambda r: fluency.encode_tokens(documents(r), vocabulary)
    model = learn_fluency(encode(rows), vocabulary)
    tests = [(1, "red green mostly blue white cold warm ghostly wet dry"), (2, "red green ghostly blue white cold warm mostly wet dry")]
    scores = {r.doc_id: r.log_probability for r in fluency.score_fluency(encode(tests), *model).collect()}
    assert scores[1] > scores[2] + 1


def test_token_probabilities_add_up_and_follow_counts():
    counts = np.random.default_rng(3).integers(0, 50, 300) ** 2
    tree = fluency.token_tree(counts)
    network = fluency.new_network(tree)
    score = lambda token: fluency.log_probabilities(tree, network, np.array([0, 5, token, 9, 0]), np.array([2]))[0]
    assert np.allclose(np.exp([score(t + 1) for t in range(300)]), (counts + 1) / (counts + 1).sum(), rtol=1e-3)
    network += np.random.default_rng(4).normal(0, 1, network.shape).astype(np.float32)
    assert abs(np.exp([score(t + 1) for t in range(300)]).sum() - 1) < 1e-3


def test_fingerprints_share_what_texts_share(documents):
    rows = odd_texts()
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(rows)).collect()}
    assert len(found) == len(rows) and found[1].fingerprint == found[3].fingerprint
    assert found[1].near_next > 0.9 and found[8].near_edited > 0.5 > found[8].near_next


def test_empty_tables_give_no_rows(documents, vocabulary):
    none = documents([])
    for result in (near_copies.group_near_copies(none), repeated_passages.drop_repeats(none), packing.pack_documents(none, vocabulary),
                   quality.judge_quality(none), fingerprints.compare_with_edits(none), byte_pairs.round_trip_digests(none, vocabulary)):
        assert result.count() == 0
