"""Near-duplicate documents: min-max hashing to find candidates, full shingle sets to confirm them.

Every permutation of the shingles gives two values, the least and the greatest,
so half the hash evaluations make a signature of the same length. Signatures
are cut into bands, and documents that agree in a band share a bucket.

No bucket is ever expanded into all its pairs. First, each document is compared
with the one of smallest id in its bucket, which links most groups of copies.
Only where a bucket still holds several groups are documents of different
groups compared by their signatures, in blocks of bounded size, and the close
ones by their full sets. A large group is compared with the documents that it
meets once, however many buckets they share. Documents with equal sets are one document throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnisales.llm.corpus import map_texts, read_table
from omnisales.llm.repeated_passages import whole_groups
from omnisales.session import checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
BANDS, BAND_VALUES = 42, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
# Signatures estimate similarity with a standard deviation of 2.5 points; this is five of them.
ESTIMATE_SLACK = 0.13
BLOCK = 1000
ANY_BAND = -1
KNOWN_WORDS = 500_000

_RANDOM = np.random.default_rng(20)
MULTIPLIERS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHUFFLE = _RANDOM.permutation(2 * PERMUTATIONS)
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted 64-bit hashes.

    Words are separated by ASCII blanks, and A to Z count as lower case. A text
    with fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(values):
        return values
    size = min(size, len(values))
    joined = values[: len(values) - size + 1] + np.uint64(size)
    for i in range(1, size):
        joined = joined * STEP + values[i : len(values) - size + 1 + i]
        joined ^= joined >> np.uint64(31)
    return np.unique(joined * MIX)


def min_max_signature(shingle_set: np.ndarray) -> np.ndarray:
    """One byte of the least and of the greatest value under every permutation, in the order of the bands."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    greatest = np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(shingle_set), 512):
        values = MULTIPLIERS[:, None] * shingle_set[None, i : i + 512]
        least = np.minimum(least, values.min(axis=1))
        greatest = np.maximum(greatest, values.max(axis=1))
    both = np.concatenate([least, greatest])[SHUFFLE] * MIX
    return (both >> np.uint64(56)).astype(np.uint8)


def band_keys(signature: np.ndarray) -> list[int]:
    """One bucket key per band; the keys of different bands differ."""
    wide = np.zeros((BANDS, 8), np.uint8)
    wide[:, :BAND_VALUES] = signature.reshape(BANDS, BAND_VALUES)
    wide[:, BAND_VALUES] = np.arange(BANDS)
    return wide.view(np.int64)[:, 0].tolist()


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a hash of the whole set and the signature; both null for texts without words."""

    def make() -> Callable[[Any, str | None], Iterator[tuple]]:
        hashes = WordHashes()

        def row(doc_id: Any, text: str | None) -> Iterator[tuple]:
            found = shingles(text, size, hashes)
            known = len(found) > 0
            yield doc_id, len(found), xxhash.xxh3_128_digest(found) if known else None, min_max_signature(found).tobytes() if known else None

        return row

    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.binary()), ("signature", pa.binary())])
    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_shingles long, set_hash binary, signature binary", schema, make)


def similar(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    """Whether two sets share at least ``similarity`` percent of their union."""
    if 100 * min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= similarity * (len(a) + len(b) - shared)


def confirm_links(pairs: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    texts = docs.select("doc_id", "text")
    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")

    def make() -> Callable[[int, int, str, str], Iterator[tuple]]:
        hashes = WordHashes()
        known = lru_cache(maxsize=64)(lambda text: shingles(text, size, hashes))

        def row(a: int, b: int, text_a: str, text_b: str) -> Iterator[tuple]:
            if similar(known(text_a), shingles(text_b, size, hashes), similarity):
                yield a, b

        return row

    return map_texts(both, ["a", "b", "text_a", "text_b"], "a long, b long", pa.schema([("a", pa.int64()), ("b", pa.int64())]), make)


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id linked to it, for every linked document but these smallest ones.

    Links are moved until each leads straight to the smallest id: every document
    hands the smallest of its neighbours to the others, in turn to the larger
    and to the smaller ones. That takes a logarithmic number of rounds.
    """
    edges = checkpoint(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    state = None
    while True:
        both_ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = checkpoint(both_ways.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
        edges = both_ways.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = checkpoint(edges.groupBy("u").agg(F.min("v").alias("m")))
        moved = edges.join(least, "u")
        edges = checkpoint(
            moved.select("u", F.col("m").alias("v")).unionByName(moved.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u != v").distinct()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("doc_id", "component_id")
        state = now


def _compare_blocks(lowest: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each block that are close to one of another group, with these partners."""
    for table in whole_groups(batches, "block", 20_000):
        block, band, side, group, doc_id = (table.column(c).to_numpy() for c in ("block", "band", "side", "group", "doc_id"))
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(block), -1)
        rows: list[tuple[int, int, int, list[int]]] = []
        ends = np.append(np.flatnonzero(block[1:] != block[:-1]) + 1, len(block))
        for start, end in zip(np.append(0, ends[:-1]), ends):
            partners: dict[int, list[int]] = {}
            for i in range(start, end - 1):
                # Side 0 is compared within itself, sides 1 and 2 with each other.
                others = np.arange(i + 1, end)
                others = others[(group[others] != group[i]) & ((side[others] != side[i]) | (side[i] == 0))]
                if not len(others):
                    continue
                same = signatures[others] == signatures[i]
                near = same.mean(axis=1) >= lowest
                same, others = same[near], others[near]
                # Strangers that share several buckets count in the first.
                first = (band[i] == ANY_BAND) | (same.reshape(len(same), BANDS, BAND_VALUES).all(axis=2).argmax(axis=1) == band[i])
                if first.any():
                    partners.setdefault(i, []).extend(doc_id[others[first]].tolist())
                    for j in others[first]:
                        partners.setdefault(j, [])
            rows += [(block[i], doc_id[i], group[i], found) for i, found in partners.items()]
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["block", "doc_id", "group", "partners"])


def _link_groups(size: int, similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Confirms close pairs block by block, until each block's groups are linked as far as they can be."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table in whole_groups(batches, "block", 4 << 20, "text"):
            links = []
            rows = table.select(["block", "doc_id", "group", "partners", "text"]).to_pylist()
            for _, members in groupby(rows, key=lambda r: r["block"]):
                own = {r["doc_id"]: r for r in members}
                sets = {d: shingles(r["text"], size, hashes) for d, r in own.items()}
                merged = {r["group"]: r["group"] for r in own.values()}

                def root(doc_id: int) -> int:
                    group = own[doc_id]["group"]
                    while merged[group] != group:
                        merged[group] = group = merged[merged[group]]
                    return group

                for a, row in own.items():
                    for b in row["partners"]:
                        if root(a) != root(b) and similar(sets[a], sets[b], similarity):
                            merged[root(a)] = root(b)
                            links.append((a, b))
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def place_in_blocks(banded: DataFrame, grouped: DataFrame) -> DataFrame:
    """``block``, ``band``, ``side``, ``group`` and ``doc_id``: the documents to compare, for buckets that hold several groups.

    The largest group of a bucket is its crowd. Whoever meets a crowd in any
    bucket is a stranger to it, and strangers are compared with the crowd once,
    not again in every bucket that they share. So copies that fill many buckets
    are placed once. Only strangers in one bucket are compared there with each other.
    """
    group = F.coalesce("component_id", "doc_id")
    members = banded.join(grouped, "doc_id", "left").select("key", "doc_id", group.alias("group"))
    counted = members.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
    mixed = counted.groupBy("key").agg(
        F.max(F.struct("n", "group")).getField("group").alias("crowd"), F.count(F.lit(1)).alias("groups"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).cast("int").alias("parts"),
    )
    met = checkpoint(members.join(mixed.where("groups > 1"), "key"))

    sides = met.select("crowd", "group", "doc_id", F.when(F.col("group") == F.col("crowd"), 1).otherwise(2).alias("side")).distinct()
    parts = sides.groupBy("crowd").agg(*(F.ceil(F.count_if(F.col("side") == i) / BLOCK).cast("int").alias(f"parts_{i}") for i in (1, 2)))
    own, facing = (F.when(F.col("side") == i, F.col("parts_1")).otherwise(F.col("parts_2")) for i in (1, 2))
    dealt = sides.join(parts, "crowd").withColumn("part", F.pmod(F.xxhash64("doc_id"), own))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), facing - 1)))
    first, second = (F.when(F.col("side") == i, F.col("part")).otherwise(F.col("other")) for i in (1, 2))
    with_crowds = dealt.select(F.xxhash64("crowd", first, second).alias("block"), F.lit(ANY_BAND).alias("band"), "side", "group", "doc_id")

    strangers = met.where("groups > 2 and group != crowd").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    strangers = strangers.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return with_crowds.unionByName(strangers.select(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        F.shiftrightunsigned("key", 8 * BAND_VALUES).cast("int").alias("band"),
        F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side"),
        "group", "doc_id",
    ))


def links_across_groups(
    banded: DataFrame, distinct_sets: DataFrame, grouped: DataFrame, docs: DataFrame, size: int, similarity: int
) -> DataFrame:
    """Links ``a``, ``b`` between documents that share a bucket but no group yet.

    One link between two groups of a block is enough, so a block gives fewer
    links than it has documents, however many pairs of them are close.
    """
    signed = place_in_blocks(banded, grouped).join(distinct_sets.select("doc_id", "signature"), "doc_id")
    close = signed.repartition("block").sortWithinPartitions("block").mapInArrow(
        partial(_compare_blocks, similarity / 100 - ESTIMATE_SLACK), "block long, doc_id long, group long, partners array<long>"
    )
    texts = close.join(docs.select("doc_id", "text"), "doc_id")
    return texts.repartition("block").sortWithinPartitions("block").mapInArrow(_link_groups(size, similarity), "a long, b long")


def group_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their shingle sets overlap by ``similarity`` percent
    of their union, and ``component_id`` is the smallest id that links reach.
    That document is kept. Texts without words are linked with nothing. Rows
    that repeat an id are one document; rows without id are kept and unlinked.
    """
    sketches = checkpoint(sketch(docs, size))
    known = sketches.where("signature is not null and doc_id is not null")
    owners = checkpoint(known.groupBy("set_hash").agg(F.min("doc_id").alias("owner")))
    distinct_sets = checkpoint(known.join(owners, "set_hash").where("doc_id = owner").select("doc_id", "signature").dropDuplicates(["doc_id"]))

    def make() -> Callable[[int, bytes], Iterator[tuple]]:
        return lambda doc_id, signature: ((key, doc_id) for key in band_keys(np.frombuffer(signature, np.uint8)))

    keys = pa.schema([("key", pa.int64()), ("doc_id", pa.int64())])
    banded = map_texts(distinct_sets, ["doc_id", "signature"], "key long, doc_id long", keys, make)
    hubs = banded.groupBy("key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "a")
    hubs = checkpoint(hubs)
    shared = checkpoint(banded.join(hubs, "key"))
    spokes = shared.where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = checkpoint(confirm_links(spokes, docs, size, similarity))
    across = links_across_groups(shared.select("key", "doc_id"), distinct_sets, components(links), docs, size, similarity)
    links = links.unionByName(across)
    linked = components(links).toDF("owner", "linked")
    own = sketches.join(owners, "set_hash", "left").join(linked, "owner", "left")
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("linked", "owner", "doc_id"))
    out = own.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of two-word shingles are at least 80 percent alike."""
    return group_near_copies(read_table(spark, data_dir, "documents"), size=2)
