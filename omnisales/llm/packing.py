"""Pack documents into training sequences of a fixed length, wasting as little room as possible.

Best-fit decreasing: the longest pieces go first, each into the fullest open
sequence that still has room. A segment tree over the possible remaining
capacities finds that sequence in logarithmic time. Pieces are dealt to tasks
by a hash, and every task streams its own pieces in descending length, so it
keeps only the numbers of its open sequences; the price is at most a few
half-filled sequences per task.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnisales.llm.byte_pairs import default_vocabulary, library_encoder
from omnisales.llm.corpus import map_texts, read_table

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree that counts them."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``size``, and its room; it is no longer open."""
        counts, node = self.counts, size + self.leaves
        if not counts[node]:
            while node & 1 or not counts[node + 1]:  # up, until more room lies to the right
                node >>= 1
                if not node:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def pack_decreasing(sizes: Iterator[int], length: int) -> Iterator[tuple[int, int]]:
    """Sequence number and offset of each size; the sizes come in descending order."""
    still_open, used = OpenSequences(length), 0
    for size in sizes:
        found = still_open.take_tightest(size)
        if found is None:
            found, used = (used, length), used + 1
        sequence, room = found
        if room > size:
            still_open.add(sequence, room - size)
        yield sequence, length - room


def cut_into_pieces(docs: DataFrame, vocabulary: bytes, length: int, end_id: int) -> DataFrame:
    """Every document's ids and an end mark, as pieces of at most ``length`` ids.

    Only documents longer than that are cut. All their pieces are full but the
    first. A null or empty text is just its end mark.
    """

    def make() -> Callable[[Any, str | None], Iterator[tuple]]:
        encode = library_encoder(vocabulary)

        def row(doc_id: Any, text: str | None) -> Iterator[tuple]:
            ids = array("I", [*encode(text or ""), end_id])
            total = len(ids)
            start, stop, piece = 0, total % length or length, 0
            while start < total:
                yield doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])
                start, stop, piece = stop, stop + length, piece + 1

        return row

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_texts(docs, ["doc_id", "text"], ddl, schema, make)


def pack_documents(
    docs: DataFrame, vocabulary: bytes, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """The place of every piece of every document: its ``sequence_id`` and its ``offset`` there.

    Pieces lie in their sequence without gaps. Repeated rows are packed as often
    as they occur, an empty table gives no rows, and other columns are ignored.
    """
    pieces = cut_into_pieces(docs, vocabulary, length, end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def sizes() -> Iterator[int]:
            for batch in batches:
                held.append(batch)
                yield from batch.column("length").to_pylist()

        first_id = TaskContext.get().partitionId() << 40
        places: list[tuple[int, int]] = []
        for place in pack_decreasing(sizes(), length):
            places.append(place)
            if len(places) == held[0].num_rows:
                batch = held.pop(0)
                sequences, offsets = zip(*places)
                places = []
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([first_id + s for s in sequences], pa.int64()), pa.array(offsets, pa.int64())],
                    names=[*batch.schema.names, "sequence_id", "offset"],
                )

    dealt = pieces.repartition(F.xxhash64("doc_id", "piece", "ids_crc32"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return ordered.mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())
