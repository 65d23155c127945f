"""Collocations: phrases whose words stand together more often than their parts stand alone.

Hashes of all phrases are counted first, which tells the frequent ones by a filter
of fixed size. If a corpus outgrows it, more phrases pass and the result is the same.

Each task then counts, at every word, the longest frequent phrase that begins there,
in a trie over word ids. Its leaves are hash containers, which burst into one
container per second word when they grow crowded. When the trie is full, its largest
subtrees leave it whole, as sorted runs. The runs of all tasks are merged shard by
shard, as the first two words deal them, and the counts add up to those of every phrase that begins another.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import merge
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnisales.llm.corpus import read_table, small_batches
from omnisales.llm.repeated_passages import whole_groups
from omnisales.llm.shingle_join import ASKED_BYTES, LOW_BITS, pack, unpack
from omnisales.session import checkpoint

LEAST = 30
TOP = 2000
LONGEST = 4  # words in a phrase
CONTAINED = 80  # percent of a phrase's occurrences that lie within one longer phrase
NO_LANGUAGE = "und"

TRIE_ENTRIES = 400_000
CONTAINER_ENTRIES = 2000
COUNTED_WORDS = 500_000
KNOWN_WORDS = 200_000

FILTER_BITS, CHUNK_BITS = 1 << 27, 1 << 20
SHARD_WORDS = 500_000
HELD_PHRASES = 2_000_000
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

# No phrase goes on beyond a piece. A dot ends each, and can't be part of a word.
END = b"."
PIECE_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", END * 9)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case, with ``END`` after every piece."""
    return ((text or "").encode().lower().translate(PIECE_ENDS) + END).replace(END, b" . ").split()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
_RUNS = pa.schema([("shard", pa.int64()), ("phrases", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter[bytes]] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            if len(words) > (END in words):
                yield _batch([(lang, word.decode(), n) for word, n in words.items() if word != END], _COUNTS)
        counts.clear()

    for batch in small_batches(batches):
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            counts[lang].update(split_words(text))
        if sum(map(len, counts.values())) > COUNTED_WORDS:
            yield from counted()
    yield from counted()


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for every single word of ``texts``."""
    return texts.mapInArrow(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


class WordHashes(dict):
    """64-bit hashes of a language's words; 0 for the end of a piece."""

    def __init__(self, lang: str):
        super().__init__()
        self.seed = xxhash.xxh3_64_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        value = 0 if word == END else xxhash.xxh3_64_intdigest(word, self.seed)
        if len(word) < 100:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = value
        return value


class PhraseHashes:
    """Hashes of all phrases in a batch of texts."""

    def __init__(self) -> None:
        self.stores: dict[str, WordHashes] = {}

    def words(self, batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, list[str], np.ndarray]:
        """Words of all texts in turn, their hashes, the texts' languages and where each text ends."""
        words, values, ends = [], [], []
        langs, texts = (c.to_pylist() for c in batch.columns)
        for lang, text in zip(langs, texts):
            own = split_words(text)
            store = self.stores.setdefault(lang, WordHashes(lang))
            values.append(np.fromiter(map(store.__getitem__, own), np.uint64, len(own)))
            words += own
            ends.append(len(words))
        return words, np.concatenate(values), langs, np.array(ends)

    @staticmethod
    def phrases(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 2 to 4 words: the hash of the phrase that begins at each word, and whether there is one."""
        joined, whole = values, values != 0
        for k in range(1, LONGEST):
            following = np.append(values[k:], np.zeros(min(k, len(values)), np.uint64))
            joined = joined * STEP + following
            joined ^= joined >> np.uint64(31)
            whole = whole & (following != 0)
            yield joined, whole


def filter_places(values: np.ndarray) -> list[np.ndarray]:
    """Three bits of the filter for each phrase, by the part of its hash that is sent."""
    mixed = (values & np.uint64((1 << LOW_BITS) - 1)) * MIX
    return [(mixed >> np.uint64(shift)) % np.uint64(FILTER_BITS) for shift in (0, 18, 37)]


class PhraseFilter:
    """A Bloom filter of fixed size: true for every phrase that it holds, and for few others."""

    def __init__(self, chunks: dict[int, bytes]):
        empty = bytes(CHUNK_BITS // 8)
        self.bits = b"".join(chunks.get(i, empty) for i in range(FILTER_BITS // CHUNK_BITS))

    def holds(self, values: np.ndarray) -> np.ndarray:
        bits, found = np.frombuffer(self.bits, np.uint8), np.ones(len(values), bool)
        for places in filter_places(values):
            found &= (bits[places >> np.uint64(3)] >> (places % np.uint64(8)).astype(np.uint8) & 1).astype(bool)
        return found


def _hash_phrases(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of phrase hashes, dealt to shards; 255 stands for all higher counts."""
    schema = pa.schema([("shard", pa.int64()), ("phrases", pa.binary()), ("counts", pa.binary())])

    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        if len(values):
            shard = ((values >> np.uint64(LOW_BITS)) * np.uint64(shards) >> np.uint64(64 - LOW_BITS)).astype(np.int64)
            starts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard))
            sent, counts = pack(values, ASKED_BYTES), np.minimum(counts, 255).astype(np.uint8)
            yield _batch([(shard[a], sent[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(starts, starts[1:])], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, amount = PhraseHashes(), [], 0
        for batch in small_batches(batches):
            for joined, whole in hashes.phrases(hashes.words(batch)[1]):
                held.append(joined[whole])
                amount += len(held[-1])
            if amount > HELD_PHRASES:
                yield from counted(held)
                held, amount = [], 0
        if held:
            yield from counted(held)

    return run


def _frequent_places(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The filter's bits for all phrases that occur ``least`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", 8 << 20, "phrases"):
            phrases, counts = table.column("phrases").to_pylist(), b"".join(table.column("counts").to_pylist())
            shard = np.repeat(table.column("shard").to_numpy().astype(np.uint64), [len(p) // ASKED_BYTES for p in phrases])
            values = unpack(b"".join(phrases), ASKED_BYTES) | shard << np.uint64(LOW_BITS)
            found, place = np.unique(values, return_inverse=True)
            frequent = found[np.bincount(place, np.frombuffer(counts, np.uint8)) >= min(least, 255)]
            places = np.concatenate(filter_places(frequent)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places // CHUNK_BITS), pa.array(places % CHUNK_BITS)], names=["chunk", "place"])

    return run


def _fill_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(CHUNK_BITS, bool))
    for batch in batches:
        chunk, place = (c.to_numpy() for c in batch.columns)
        for c in np.unique(chunk):
            bits[int(c)][place[chunk == c]] = True
    if bits:
        yield _batch([(c, np.packbits(b, bitorder="little").tobytes()) for c, b in bits.items()], pa.schema([("chunk", pa.int32()), ("bits", pa.binary())]))


def phrase_filter(texts: DataFrame, shards: int, least: int) -> PhraseFilter:
    """The filter of frequent phrases, built chunk by chunk; at most 16 MB reach the driver."""
    hashed = texts.mapInArrow(_hash_phrases(shards), "shard long, phrases binary, counts binary")
    places = hashed.repartition("shard").sortWithinPartitions("shard").mapInArrow(_frequent_places(least), "chunk int, place int")
    chunks = places.repartition("chunk").mapInArrow(_fill_chunks, "chunk int, bits binary")
    return PhraseFilter({r.chunk: bytes(r.bits) for r in chunks.collect()})


def escape(word: bytes) -> bytes:
    """The word without null characters, so that one can stand between words and sort before all others."""
    return word.replace(b"\x01", b"\x01\x02").replace(b"\0", b"\x01\x01")


def unescape(word: bytes) -> str:
    return word.replace(b"\x01\x01", b"\0").replace(b"\x01\x02", b"\x01").decode()


class PhraseTrie:
    """Counts of phrases: first words lead to containers, crowded ones by way of the second word."""

    def __init__(self) -> None:
        self.containers: dict[int, dict[tuple[int, ...], int]] = {}
        self.burst: dict[int, dict[int, dict[tuple[int, ...], int]]] = {}
        self.entries = 0

    def add(self, first: int, rest: tuple[int, ...], n: int) -> None:
        if first in self.burst:
            container, rest = self.burst[first].setdefault(rest[0], {}), rest[1:]
        else:
            container = self.containers.setdefault(first, {})
        if rest in container:
            container[rest] += n
            return
        container[rest] = n
        self.entries += 1
        if len(container) > CONTAINER_ENTRIES and first not in self.burst:
            children = self.burst[first] = {}
            for (second, *others), count in self.containers.pop(first).items():
                children.setdefault(second, {})[tuple(others)] = count

    def take_subtree(self, first: int) -> Iterator[tuple[tuple[int, ...], int]]:
        """Remove all phrases that begin with ``first``, and return them with their counts."""
        found = [((first, *rest), n) for rest, n in self.containers.pop(first, {}).items()]
        for second, container in self.burst.pop(first, {}).items():
            found += [((first, second, *rest), n) for rest, n in container.items()]
        self.entries -= len(found)
        return iter(found)

    def largest_first(self) -> list[int]:
        sizes = {first: len(container) for first, container in self.containers.items()}
        sizes |= {first: sum(map(len, children.values())) for first, children in self.burst.items()}
        return sorted(sizes, key=sizes.__getitem__, reverse=True)


def _count_phrases(frequent: PhraseFilter, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """At every word, the longest frequent phrase that begins there, as sorted runs with counts.

    A phrase is its language and its words. The first two words choose the shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, trie = PhraseHashes(), PhraseTrie()
        ids: dict[tuple[str, bytes], int] = {}

        def spill(entries_left: int) -> Iterator[pa.RecordBatch]:
            names, runs = list(ids), defaultdict(list)
            for first in trie.largest_first():
                if trie.entries <= entries_left:
                    break
                for numbers, n in trie.take_subtree(first):
                    phrase = [escape(names[first][0].encode()), *(escape(names[i][1]) for i in numbers)]
                    runs[xxhash.xxh3_64_intdigest(b"\0".join(phrase[:3])) % shards].append((b"\0".join(phrase), n))
            if runs:
                yield _batch([(shard, *map(list, zip(*sorted(run)))) for shard, run in runs.items()], _RUNS)

        for batch in small_batches(batches):
            words, values, langs, ends = hashes.words(batch)
            longest, length = np.zeros(len(values), np.uint64), np.ones(len(values), np.int64)
            for k, (joined, whole) in enumerate(hashes.phrases(values), 2):
                at = np.flatnonzero(whole & (length == k - 1))
                at = at[frequent.holds(joined[at])]
                longest[at], length[at] = joined[at], k
            begins = np.flatnonzero(length > 1)
            _, first, counts = np.unique(longest[begins], return_index=True, return_counts=True)
            first = begins[first]
            for i, k, text, n in zip(first.tolist(), length[first].tolist(), np.searchsorted(ends, first, "right").tolist(), counts.tolist()):
                lang = langs[text]
                phrase = [ids.setdefault((lang, word), len(ids)) for word in words[i : i + k]]
                trie.add(phrase[0], tuple(phrase[1:]), n)
            if len(ids) > KNOWN_WORDS:
                yield from spill(0)
                ids.clear()
            elif trie.entries > TRIE_ENTRIES:
                yield from spill(TRIE_ENTRIES // 2)
        yield from spill(0)

    return run


def count_beginnings(phrases: Iterable[tuple[bytes, int]], least: int) -> Iterator[tuple[str, str, int]]:
    """Language, words and count of all phrases that begin the sorted ones, where they reach ``least``."""
    last: list[bytes] = []
    sums = [0] * (LONGEST + 2)
    for phrase, n in chain(phrases, [(b"", 0)]):
        parts = phrase.split(b"\0")
        same = 0
        while same < min(len(last), len(parts)) and last[same] == parts[same]:
            same += 1
        for i in range(max(same + 1, 3), len(last) + 1):
            if sums[i] >= least:
                yield unescape(last[0]), " ".join(map(unescape, last[1:i])), sums[i]
            sums[i] = 0
        last = parts
        for i in range(3, len(last) + 1):
            sums[i] += n


def _merge_runs(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", 8 << 20, "phrases"):
            rows = []
            for _, runs in groupby(zip(*(table.column(c).to_pylist() for c in _RUNS.names)), key=itemgetter(0)):
                rows += count_beginnings(merge(*(zip(phrases, counts) for _, phrases, counts in runs)), least)
            if rows:
                yield _batch(rows, _COUNTS)

    return run


def phrase_counts(texts: DataFrame, n_words: int, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for phrases of 2 to 4 words that occur ``least`` times or more."""
    shards = min(1 << (64 - LOW_BITS), max(256, n_words // SHARD_WORDS))
    runs = texts.mapInArrow(_count_phrases(phrase_filter(texts, shards, least), shards), "shard long, phrases array<binary>, counts array<long>")
    return runs.repartition("shard").sortWithinPartitions("shard").mapInArrow(_merge_runs(least), "lang string, phrase string, n long")


def _words(phrase: Column, start: Any, length: Any) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def mine_collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts where they stand apart most
    often, and ``n`` all words of the language. The score is two million times ``a``
    over ``l + r``, rounded down. Phrases that mostly occur within one longer phrase
    are left out. Ties go to the more frequent phrase, then by the phrase's bytes.

    Null texts are empty, a null language is ``und``, and repeated rows count each time.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = checkpoint(word_counts(texts))
    sizes = checkpoint(words.groupBy("lang").agg(F.sum("n").alias("n")))
    n_words = sizes.agg(F.sum("n")).first()[0] or 0
    counts = checkpoint(phrase_counts(texts, n_words, least).unionByName(words.where(F.col("n") >= least)))

    length = F.size(F.split("phrase", " "))
    candidates = counts.withColumn("length", length).where("length > 1").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("left", _words(F.col("phrase"), 1, F.col("k"))).withColumn("right", _words(F.col("phrase"), F.col("k") + 1, F.col("length")))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = candidates.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    inner = inner.groupBy("lang", _words(F.col("phrase"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("within"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(f"within is null or 100 * within < {CONTAINED} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 collocations of every language in the documents of a folder."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
