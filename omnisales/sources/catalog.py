"""Stored tables and views: namespaces, full replacement and partitioned writes.

Tables are Parquet folders. A replacement writes the new rows into a fresh
folder and only then points the catalog name at it, so a failed write never
leaves a half-replaced table behind; earlier folders are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog namespace if it does not exist yet."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`{loc}")


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with the rows of ``df``.

    A partitioned write first rebalances on the partition column: adaptive
    execution then packs small dates into few tasks and splits a hot date over
    several, so file sizes stay even however skewed the dates are.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
        df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def register_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType | None = None, partition_by: str | None = None
) -> None:
    """Point a catalog table name at a Parquet folder, replacing an earlier one.

    With a schema the table is declared rather than inferred, so an empty
    folder (an empty table) registers too.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        spark.catalog.createTable(name, path=path, source="parquet")
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{parts} LOCATION '{path}'")


def replace_table(df: DataFrame, name: str, root: str, partition_by: str | None = None) -> str:
    """Store ``df`` as table ``name`` under ``root``; returns the new folder."""
    short = name.split(".")[-1]
    path = f"{root.rstrip('/')}/{short}/{uuid.uuid4().hex[:12]}"
    write_parquet(df, path, partition_by)
    schema = df.schema
    if partition_by:
        schema = T.StructType([f for f in schema.fields if f.name != partition_by] + [schema[partition_by]])
    register_table(df.sparkSession, name, path, schema, partition_by)
    if partition_by:
        df.sparkSession.sql(f"MSCK REPAIR TABLE {name}")
    return path


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish ``query`` as a lasting catalog view, replacing an earlier one.

    It is kept as long as the catalog: with a shared metastore, after the job has ended.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
