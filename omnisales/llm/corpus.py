"""Shared helpers: reading corpus tables and mapping a function over record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that few texts are held as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(
    docs: DataFrame,
    columns: Sequence[str],
    schema: str,
    arrow_schema: pa.Schema,
    make: Callable[[], Callable[..., Iterable[tuple]]],
) -> DataFrame:
    """Rows made from ``columns`` of every row, one record batch at a time.

    ``make`` runs once per task and returns a function that takes the values of
    one row and yields output tuples in the order of ``schema``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_function = make()
        for batch in small_batches(batches):
            rows = [out for row in zip(*(c.to_pylist() for c in batch.columns)) for out in row_function(*row)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow_schema)],
                    schema=arrow_schema,
                )

    return docs.select(*columns).mapInArrow(run, schema)
