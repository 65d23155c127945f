"""Remove every passage of 100 bytes or more that already stands earlier in the corpus.

A string of 100 bytes is judged by suffix arrays, and the work is split so that
equal strings always meet in one shard. Each string has an anchor, the 32 bytes
in it with the smallest hash, so equal strings have equal anchors. Strings that
follow one another under one anchor form a run.

1. Every text is cut into runs. A run is known by its anchor and by a hash of
   its bytes. Equal runs are folded where they are met, before any shuffle:
   whatever follows the first copy is a repeat.
2. Per anchor, a run without a partner is dropped, equal runs are folded again,
   and runs that differ are asked for.
3. The bytes of these go to the anchor's shard, whose suffix array brings equal
   strings of different runs together. All but the first are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from omnisales.llm.corpus import read_table, small_batches
from omnisales.llm.suffix_arrays import shared_prefixes, suffix_array
from omnisales.session import work_path

LENGTH = 100
ANCHOR = 32
SLICE_BYTES = 1 << 20
SHARD_BYTES = 2 << 20
# Runs of an anchor beyond this number are dealt out string by string.
CROWDED = 20_000

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)
RUNS = "anchor long, context long, doc_id long, start int, length int, repeated boolean"
RUN_FIELDS = ("anchor", "context", "doc_id", "start", "length", "repeated")


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RangeHashes:
    """Polynomial hashes of any stretch of a byte array."""

    powers = _powers(BASE, 1)
    inverses = _powers(INVERSE, 1)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(self.powers) < n:
            RangeHashes.powers, RangeHashes.inverses = _powers(BASE, n), _powers(INVERSE, n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: n - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverses[: len(self.sums)][starts] * MIX
        return mixed ^ (mixed >> np.uint64(29))


def find_runs(
    data: np.ndarray, valid: np.ndarray, string: int = LENGTH, gram: int = ANCHOR
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, context hash, start and byte length of every run of valid starts of strings of ``string`` bytes."""
    none = np.empty(0, np.int64)
    if len(data) < string or not valid.any():
        return none, none, none, none
    hashes = RangeHashes(data)
    grams = hashes.of(slice(0, len(data) - gram + 1), slice(gram, None))
    # The smallest hash of each string, the last of equals; the low bits hold its place.
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64))
    width, reach = string - gram + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.flatnonzero(valid[: len(least)])
    anchors = (low - (least[starts] & low)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    counts = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    length = counts + string - 1
    context = hashes.of(begin, begin + length) ^ (length.astype(np.uint64) * BASE)
    return grams[anchors[first]].view(np.int64), context.view(np.int64), begin, length


def slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts of a batch in slices of about a megabyte.

    Yields the bytes, which of them may start a string, and the document and
    the place there of every text's part. A longer text is cut with an overlap.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(p) for _, _, p in parts])
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(ends[-1])
        shift = ends - lengths - np.array([start for _, start, _ in parts])
        return (np.frombuffer(b"".join([p for _, _, p in parts]), np.uint8), left >= LENGTH,
                np.repeat([d for d, _, _ in parts], lengths), np.repeat(shift, lengths))

    rows = (row for few in small_batches([batch]) for row in zip(*(c.to_pylist() for c in few.columns)))
    for doc_id, text in rows:
        data = text.encode()
        for start in range(0, len(data) - LENGTH + 1, SLICE_BYTES):
            part = data[start : start + SLICE_BYTES + LENGTH - 1]
            parts.append((doc_id, start, part))
            size += len(part)
            if size >= SLICE_BYTES:
                yield joined()
                parts, size = [], 0
    if parts:
        yield joined()


def later_copies(context: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by context and place; and in that order, whether a run starts later than the first of its context."""
    order = np.lexsort((start, doc_id, context))
    c, d, s = context[order], doc_id[order], start[order]
    first = np.flatnonzero(np.append(True, c[1:] != c[:-1]))
    owner = np.repeat(first, np.diff(np.append(first, len(c))))
    return order, (d != d[owner]) | (s != s[owner])


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for data, valid, doc_ids, shift in slices(batch):
            anchor, context, begin, length = find_runs(data, valid)
            found.append((anchor, context, doc_ids[begin], begin - shift[begin], length))
        if found:
            columns = [np.concatenate(c) for c in zip(*found)]
            order, repeated = later_copies(*columns[1:4])
            columns = [c[order] for c in columns]
            # Repeats need no partner any more, so they travel under a key of their own.
            columns[0] = np.where(repeated, columns[1] ^ columns[2], columns[0])
            yield _run_batch(*columns, repeated)


def _run_batch(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names=RUN_FIELDS)


def _repeat_batch(doc_id: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    """Repeats that are settled, whose hashes nobody needs any more."""
    none = np.zeros(len(doc_id), np.int64)
    return _run_batch(none, none, doc_id, start, length, none == 0)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int, weight: str | None = None) -> Iterator[pa.Table]:
    """Sorted batches as tables that never split a key, once they reach ``size`` rows or bytes of ``weight``."""
    held: list[pa.RecordBatch] = []
    amount = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if amount >= size and (cut or keys[0] != held[-1].column(key)[-1].as_py()):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, amount, batch = [], 0, batch.slice(cut)
        held.append(batch)
        amount += batch.column(weight).nbytes if weight else batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats, and the first copies of runs that share an anchor but differ; ``context`` then counts the latter."""
    for table in whole_groups(batches, "anchor", 200_000):
        columns = [c.to_numpy() for c in table.columns]
        done = columns[5].astype(bool)
        if done.any():
            yield _repeat_batch(*(c[done] for c in columns[2:5]))
        anchor, context, doc_id, start, length = (c[~done] for c in columns[:5])
        if not len(anchor):
            continue
        order, repeated = later_copies(context, doc_id, start)
        anchor, context, doc_id, start, length = (c[order] for c in (anchor, context, doc_id, start, length))
        yield _repeat_batch(*(c[repeated] for c in (doc_id, start, length)))
        _, group, rivals = np.unique(anchor[~repeated], return_inverse=True, return_counts=True)
        asked = rivals[group] > 1
        kept = [c[~repeated][asked] for c in (anchor, context, doc_id, start, length, repeated)]
        kept[1] = rivals[group][asked]
        yield _run_batch(*kept)


def _run_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs asked for; a crowded anchor's strings go by their own hashes."""
    for batch in small_batches(batches):
        rows = []
        for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
            data = text.encode()
            for run in runs:
                part = data[run["start"] : run["start"] + run["length"]]
                if run["context"] <= CROWDED:
                    rows.append((run["anchor"], doc_id, run["start"], part))
                    continue
                for i in range(len(part) - LENGTH + 1):
                    string = part[i : i + LENGTH]
                    key = int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "little", signed=True)
                    rows.append((key, doc_id, run["start"] + i, string))
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["anchor", "doc_id", "start", "bytes"])


def repeated_strings(doc_id: np.ndarray, start: np.ndarray, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Part and place there of every string of 100 bytes that stands earlier in another part, or in the same one."""
    lengths = np.array([len(p) for p in parts])
    begin = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"".join(parts), np.uint8)
    part = np.repeat(np.arange(len(parts)), lengths)
    place = np.arange(len(text)) - begin[part]
    order = suffix_array(text, LENGTH)
    order = order[place[order] + LENGTH <= lengths[part[order]]]
    same = shared_prefixes(text, order, LENGTH)
    ranks = np.empty(len(parts), np.int64)
    by_place = np.lexsort((start, doc_id))
    d, s = doc_id[by_place], start[by_place]
    ranks[by_place] = np.cumsum(np.append(False, (d[1:] != d[:-1]) | (s[1:] != s[:-1])))
    position = (ranks[part[order]] << 32) + place[order]
    first = np.flatnonzero(~same)
    earliest = np.repeat(np.minimum.reduceat(position, first), np.diff(np.append(first, len(order)))) if len(order) else position
    later = np.sort(order[position != earliest])
    return part[later], place[later]


def _compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "anchor", SHARD_BYTES, "bytes"):
        doc_id, start = (table.column(c).to_numpy() for c in ("doc_id", "start"))
        part, place = repeated_strings(doc_id, start, table.column("bytes").to_pylist())
        if not len(part):
            continue
        first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (place[1:] != place[:-1] + 1)))
        length = np.diff(np.append(first, len(part))) + LENGTH - 1
        part, place = part[first], place[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_id[part]), pa.array((start[part] + place).astype(np.int32)), pa.array(length.astype(np.int32))],
            names=["doc_id", "start", "length"],
        )


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``length`` in UTF-8 bytes of all repeated stretches; they may overlap.

    A string is repeated if it starts earlier too: in a document with a smaller
    id, or before that place in the same one. Matches never cross documents.
    Documents without id neither lose nor repeat anything.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    runs = texts.mapInArrow(_runs_of_texts, RUNS)
    # Written as a table, since that takes a fraction of a checkpoint's room.
    path = work_path(docs.sparkSession, "matched-runs")
    runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_match_runs, RUNS).write.parquet(path)
    matched = docs.sparkSession.read.parquet(path)
    asked = matched.where("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "context", "start", "length")).alias("runs"))
    parts = texts.join(asked, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        _run_bytes, "anchor long, doc_id long, start int, bytes binary"
    )
    compared = parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare_shards, "doc_id long, start int, length int"
    )
    return matched.where("repeated").select("doc_id", "start", "length").unionByName(compared)


def remaining(data: bytes, repeats: list[dict[str, int]] | None) -> tuple[bytes, int]:
    """A text without its repeated stretches, and how many separate stretches these are."""
    kept, end, spans = [], 0, 0
    for start, length in sorted((r["start"], r["length"]) for r in repeats or ()):
        if start > end or not spans:
            kept.append(data[end:start])
            spans += 1
        end = max(end, start + length)
    return b"".join([*kept, data[end:]]), spans


def drop_repeats(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns named in ``carry``, the byte counts ``n_bytes`` and ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    Null and empty texts have no bytes. A cut can fall inside a character, so
    ``kept`` is binary.
    """
    repeats = find_repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, found = (c.to_pylist() for c in batch.columns[:2])
            data = [(t or "").encode() for t in texts]
            kept, spans = zip(*map(remaining, data, found))
            sizes = [len(d) for d in data]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(sizes, pa.int64()),
                 pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=[*batch.schema.names[2:], "n_bytes", "n_removed", "n_spans", "kept"],
            )

    own = docs.select("doc_id", "text", *carry)
    joined = own.join(repeats, "doc_id", "left").select("text", "repeats", "doc_id", *carry)
    schema = StructType(joined.schema.fields[2:])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    return joined.mapInArrow(cut, schema.add("kept", BinaryType()))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once earlier passages are gone, as a digest."""
    cut = drop_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
