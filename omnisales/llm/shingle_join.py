"""Similarity join on sets of word shingles, by counting how often documents occur in inverted lists.

Two sets that are alike share most of their shingles, so only a document whose
shingles mostly stand in other documents too can have a partner. These are found
first: every batch of documents asks once per distinct shingle whether another
batch has it, and the answers go back to the batch.

The remaining sets meet in stars. With the rarest shingles first, two sets that
are alike must share one of their first few. All documents with such a shingle join the star of the smallest
id among them, so that most copies travel once, not once per shared shingle.

Within a star, a document is looked up in the inverted lists of its shingles.
The longest lists are set aside; the short ones are merged over a heap, skipping
documents that can't occur often enough, and what is left is probed in the long
lists by binary search. A star beyond ``STAR`` documents is searched in parts.
All parts hold its centre, and documents that don't reach the centre then visit
the other parts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from math import log2
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnisales.llm.corpus import map_texts, read_table, small_batches
from omnisales.llm.near_copies import WordHashes, components, shingles
from omnisales.llm.repeated_passages import whole_groups
from omnisales.session import checkpoint

SHINGLE_WORDS = 3
SIMILARITY = 90  # percent
STAR = 2000
# Cost of one binary probe, as a share of the cost of merging one entry; it decides how many lists are set aside.
PROBE_COST = 0.01

SHARD_CHARS = 1 << 22
ASKED_BYTES = 5  # what is sent of a shingle's hash; the shard stands for the rest
MEMBER_BYTES = 6  # what a document keeps of it
LOW_BITS = 8 * ASKED_BYTES
NOBODY = 0xFFFF

QUESTIONS = "shard long, batch long, asked binary, asking binary, known binary, knowing binary, ids array<long>, sizes array<long>"
ANSWERS = "batch long, members binary, owners binary, spread binary, ids array<long>, sizes array<long>"
SETS = "doc_id long, n_shingles long, set_hash binary, members binary"


def _arrow(names: str, *kinds: pa.DataType) -> pa.Schema:
    return pa.schema(list(zip(names.split(), kinds)))


_LONGS, _LONG, _BINARY = pa.list_(pa.int64()), pa.int64(), pa.binary()
_QUESTIONS = _arrow("shard batch asked asking known knowing ids sizes", _LONG, _LONG, _BINARY, _BINARY, _BINARY, _BINARY, _LONGS, _LONGS)
_ANSWERS = _arrow("batch members owners spread ids sizes", _LONG, _BINARY, _BINARY, _BINARY, _LONGS, _LONGS)
_SETS = _arrow("doc_id n_shingles set_hash members", _LONG, _LONG, _BINARY, _BINARY)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bytes of every value, one row each."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width]


def unpack(data: bytes, width: int) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return values.view(np.uint64)[:, 0]


def _ask(size: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal the shingles of each batch of documents to shards, once per batch.

    Shingles that several documents of the batch have need no answer: they stay
    with their documents and are spread evenly over the rows.
    """
    low = np.uint64((1 << LOW_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        first_batch = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(small_batches(batches, min(10_000, max(100, shards * 2 // 5)))):
            ids, texts = (c.to_pylist() for c in batch.columns)
            sets = [shingles(text, size, hashes) for text in texts]
            values = np.concatenate(sets)
            owners = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])
            shard = (values >> np.uint64(LOW_BITS)) * np.uint64(shards) >> np.uint64(64 - LOW_BITS)
            values = shard << np.uint64(LOW_BITS) | values & low
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            change = values[1:] != values[:-1]
            first, last = np.append(True, change)[: len(values)], np.append(change, True)[: len(values)]
            alone = first & last
            # In the order of the documents, these rows compress better.
            order = np.flatnonzero(~alone)[np.argsort(owners[~alone], kind="stable")]
            known, knowing = pack(values[order], MEMBER_BYTES), owners[order]
            asked, asking = values[first], np.where(alone, owners, NOBODY)[first].astype(np.uint16)
            shard = (asked >> np.uint64(LOW_BITS)).astype(np.int64)
            order = np.lexsort((asking, shard))
            asked, asking = pack(asked[order], ASKED_BYTES), asking[order]
            starts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)]), len(shard))
            share = np.linspace(0, len(known), max(2, len(starts))).astype(int)
            rows = [
                (shard[a], first_batch + number, asked[a:b].tobytes(), asking[a:b].tobytes(), known[c:d].tobytes(), knowing[c:d].tobytes(), None, None)
                for a, b, c, d in zip(starts, starts[1:], share, share[1:])
            ] or [(number % shards, first_batch + number, b"", b"", b"", b"", None, None)]
            i = number % len(rows)
            rows[i] = (*rows[i][:6], ids, [len(s) for s in sets])
            yield _record_batch(rows, _QUESTIONS)

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every row, the shingles that other documents have as well, and how many batches have them."""
    for table in whole_groups(batches, "shard", 8 << 20, "asked"):
        questions = table.column("asked").to_pylist()
        lengths = [len(q) // ASKED_BYTES for q in questions]
        shards = table.column("shard").to_numpy().astype(np.uint64)
        values = unpack(b"".join(questions), ASKED_BYTES) | np.repeat(shards << np.uint64(LOW_BITS), lengths)
        asking = np.frombuffer(b"".join(table.column("asking").to_pylist()), np.uint16)
        _, place, count = np.unique(values, return_inverse=True, return_counts=True)
        count = np.minimum(count, 0xFFFF).astype(np.uint16)[place]
        shared = (count > 1) | (asking == NOBODY)
        ends = np.append(0, np.cumsum(shared))[np.append(0, np.cumsum(lengths))]
        values, asking, count = pack(values[shared], MEMBER_BYTES), asking[shared], count[shared]
        rows = [
            (batch, values[a:b].tobytes() + known, asking[a:b].tobytes() + knowing, count[a:b].tobytes() + bytes(len(knowing)), ids, sizes)
            for a, b, batch, known, knowing, ids, sizes in zip(
                ends, ends[1:], *(table.column(c).to_pylist() for c in ("batch", "known", "knowing", "ids", "sizes"))
            )
            if b > a or known or ids
        ]
        if rows:
            yield _record_batch(rows, _ANSWERS)


def least_shared(n: int, similarity: int) -> int:
    """How many shingles a set of ``n`` shares at least with any set that is alike."""
    return -(-similarity * n // 100)


def _gather(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every document with its number of shingles; those that can have a partner also with their shared shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "batch", 4 << 20, "members"):
            rows = []
            for _, parts in groupby(table.to_pylist(), key=lambda r: r["batch"]):
                parts = list(parts)
                ids, sizes = next((p["ids"], p["sizes"]) for p in parts if p["ids"] is not None)
                members = unpack(b"".join(p["members"] for p in parts), MEMBER_BYTES)
                owners, spread = (np.frombuffer(b"".join(p[c] for p in parts), np.uint16) for c in ("owners", "spread"))
                # What several documents of the batch have was asked once, on nobody's behalf.
                _, place = np.unique(members, return_inverse=True)
                batches_with = np.zeros(len(members), np.uint16)
                np.maximum.at(batches_with, place, spread)
                order = np.lexsort((members, batches_with[place], owners))
                members, ends = members[order], np.searchsorted(owners[order], np.arange(len(ids) + 1))
                for doc_id, n, a, b in zip(ids, sizes, ends, ends[1:]):
                    if doc_id is None or not n or b - a < least_shared(n, similarity):
                        rows.append((doc_id, n, None, None))
                        continue
                    own = pack(members[a:b], MEMBER_BYTES).tobytes()
                    # Only sets that are shared as a whole can be equal.
                    rows.append((doc_id, n, xxhash.xxh3_128_digest(own + (b"" if b - a == n else b"%d" % doc_id)), own))
            yield _record_batch(rows, _SETS)

    return run


def shared_shingles(docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, and for documents that can have a partner ``set_hash`` and ``members``, rarest first.

    ``docs`` must come in the same order each time it is read, as stored tables do.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = min(1 << (64 - LOW_BITS), max(256, chars // SHARD_CHARS))
    questions = docs.select("doc_id", "text").mapInArrow(_ask(size, shards), QUESTIONS)
    answers = questions.repartition("shard").sortWithinPartitions("shard").mapInArrow(_answer, ANSWERS)
    return answers.repartition("batch").sortWithinPartitions("batch").mapInArrow(_gather(similarity), SETS)


def occurrences(lists: list[list[int]], least: int) -> Iterator[tuple[int, int]]:
    """Numbers that stand in at least ``least`` of the ascending lists, with how many lists have them."""
    frontier = [(numbers[0], i) for i, numbers in enumerate(lists)]
    heapify(frontier)
    while len(frontier) >= least:
        number = frontier[0][0]
        behind = []
        while frontier and frontier[0][0] == number:
            behind.append(heappop(frontier)[1])
        following = number + 1
        if len(behind) >= least:
            yield number, len(behind)
        else:
            # With fewer than ``least`` lists behind it, nothing before the next number can occur often enough.
            while frontier and len(behind) < least - 1:
                behind.append(heappop(frontier)[1])
            if not frontier:
                return
            following = max(following, frontier[0][0])
        for i in behind:
            at = bisect_left(lists[i], following)
            if at < len(lists[i]):
                heappush(frontier, (lists[i][at], i))


class Groups:
    """Documents of a block, merged into groups as links appear."""

    def __init__(self, first: list[int]):
        self.parent = {g: g for g in first}
        self.own = first
        self.count: dict[int, int] = defaultdict(int)
        for g in first:
            self.count[g] += 1
        self.largest = max(self.count, key=self.count.__getitem__)

    def of(self, i: int) -> int:
        group = self.own[i]
        while self.parent[group] != group:
            self.parent[group] = group = self.parent[self.parent[group]]
        return group

    def merge(self, i: int, j: int) -> None:
        a, b = self.of(i), self.of(j)
        self.parent[b] = a
        self.count[a] += self.count.pop(b)
        if self.largest == b or self.count[a] > self.count[self.largest]:
            self.largest = a


class Lists:
    """Inverted lists of the sets of a block."""

    def __init__(self, sets: list[list[int]], sizes: list[int], listed: list[int], similarity: int):
        self.sets, self.sizes, self.similarity = sets, sizes, similarity
        self.lists: dict[int, list[int]] = defaultdict(list)
        for i in listed:
            for member in sets[i]:
                self.lists[member].append(i)

    def link(self, i: int, groups: Groups) -> Iterator[int]:
        """Merge document ``i`` with every group that holds a set like its own, and tell one document of each."""
        n, least = self.sizes[i], least_shared(self.sizes[i], self.similarity)
        lists = [found for member in self.sets[i] if (found := self.lists.get(member)) and found != [i]]
        if len(lists) < least:
            return
        lists.sort(key=len)
        aside = min(least - 1, int(least / (PROBE_COST * log2(len(lists[-1]) + 1) + 1)))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        for j, shared in occurrences(short, least - aside):
            if groups.of(i) == groups.of(j):
                continue
            needed = -(-self.similarity * (n + self.sizes[j]) // (100 + self.similarity))
            for left, numbers in zip(range(aside, 0, -1), long):
                if shared >= needed or shared + left < needed:
                    break
                at = bisect_left(numbers, j)
                shared += at < len(numbers) and numbers[at] == j
            if shared >= needed:
                groups.merge(i, j)
                yield j


def link_block(sets: list[list[int]], sizes: list[int], groups: Groups, visitors: list[int], similarity: int) -> Iterator[tuple[int, int]]:
    """Links that join the groups of a block as far as links can.

    Visitors are looked up among the others. Without visitors, all are looked up
    but those in the largest group: a link between two groups has an end outside it.
    """
    residents = sorted(set(range(len(sets))) - set(visitors))
    lists = Lists(sets, sizes, residents, similarity)
    for i in visitors:
        yield from ((i, j) for j in lists.link(i, groups))
    waiting, asked = ([] if visitors else residents), True
    while asked and waiting:
        asked, later = False, []
        for i in waiting:
            if groups.of(i) == groups.largest:
                later.append(i)
            else:
                asked = True
                yield from ((i, j) for j in lists.link(i, groups))
        waiting = later


def _search(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block", 8 << 20, "members"):
            links = []
            for _, rows in groupby(table.to_pylist(), key=lambda r: r["block"]):
                rows = sorted(rows, key=lambda r: r["doc_id"])
                ids = [r["doc_id"] for r in rows]
                sets = [unpack(r["members"], MEMBER_BYTES).tolist() for r in rows]
                visitors = [i for i, r in enumerate(rows) if r["visits"]]
                groups = Groups([r["group"] for r in rows])
                found = link_block(sets, [r["n_shingles"] for r in rows], groups, visitors, similarity)
                links += [(ids[i], ids[j]) for i, j in found]
            if links:
                yield _record_batch(links, _arrow("a b", _LONG, _LONG))

    return run


def _search_blocks(placed: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links ``a``, ``b`` within blocks; ``placed`` has ``hub``, ``part``, ``doc_id``, ``group`` and ``visits``."""
    rows = placed.withColumn("block", F.xxhash64("hub", "part")).drop("hub", "part").join(sets, "doc_id")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(_search(similarity), "a long, b long")


def link_sets(sets: DataFrame, similarity: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``sets`` that are alike."""

    def make() -> Callable[[int, int, bytes], Iterator[tuple]]:
        def row(doc_id: int, n: int, members: bytes) -> Iterator[tuple]:
            # The rarest shingles are those of one document. They have no partner, so only the rest of the first few counts.
            own = unpack(members, MEMBER_BYTES)
            return ((key, doc_id) for key in own[: len(own) - least_shared(n, similarity) + 1].tolist())

        return row

    firsts = map_texts(sets, ["doc_id", "n_shingles", "members"], "key long, doc_id long", _arrow("key doc_id", _LONG, _LONG), make)
    hubs = firsts.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "hub")
    stars = checkpoint(firsts.join(hubs, "key").select("hub", "doc_id").distinct())
    parts = stars.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / STAR).cast("int").alias("parts"))
    dealt = checkpoint(stars.join(parts, "hub").withColumn("own_part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    first_parts = F.when(F.col("doc_id") == F.col("hub"), everywhere).otherwise(F.array("own_part"))
    placed = dealt.select("hub", F.explode(first_parts).alias("part"), "doc_id", F.col("doc_id").alias("group"), F.lit(False).alias("visits"))
    links = checkpoint(_search_blocks(placed, sets, similarity))

    split = dealt.where("parts > 1")
    if split.isEmpty():
        return links
    linked = checkpoint(components(links))
    grouped = split.join(linked, "doc_id", "left").withColumn("group", F.coalesce("component_id", "doc_id")).drop("component_id")
    centres = linked.toDF("hub", "centre")
    apart = grouped.join(centres, "hub", "left").where(F.col("group") != F.coalesce("centre", "hub")).drop("centre")
    visits = apart.withColumn("part", F.explode(everywhere)).where("part != own_part").withColumn("visits", F.lit(True))
    stays = grouped.join(apart.select("hub").distinct(), "hub", "left_semi").withColumn("part", F.col("own_part")).withColumn("visits", F.lit(False))
    columns = ["hub", "part", "doc_id", "group", "visits"]
    return links.unionByName(_search_blocks(stays.select(columns).unionByName(visits.select(columns)), sets, similarity))


def join_alike(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their sets of distinct shingles of ``size`` words
    overlap by ``similarity`` percent of their union; ``component_id`` is the
    smallest id that links reach. A text with fewer words is one shingle. Texts
    that are null or have no words are linked with nothing. Repeated rows come out
    as often as they go in, each linked by its own text; rows without id have no
    component. Other columns of ``docs`` are ignored, and an empty table gives an
    empty result.
    """
    sets = checkpoint(shared_shingles(docs, size, similarity))
    whole = sets.where("members is not null")
    same = [F.first(c).alias(c) for c in ("n_shingles", "members")]
    distinct_sets = checkpoint(whole.groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"), *same))
    owners = distinct_sets.select("set_hash", F.col("doc_id").alias("owner"))
    linked = components(link_sets(distinct_sets.drop("set_hash"), similarity)).toDF("owner", "linked")
    own = sets.select("doc_id", "n_shingles", "set_hash").join(owners, "set_hash", "left").join(linked, "owner", "left")
    return own.select("doc_id", "n_shingles", F.coalesce("linked", "owner", "doc_id").alias("component_id"))


def documents_alike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all documents whose sets of three-word shingles are at least 90 percent alike."""
    return join_alike(read_table(spark, data_dir, "documents"))
