"""Table sinks: date-partitioned Parquet tables replaced one partition at a time, and the outbox.

Writes use dynamic partition overwrite, so a job replaces exactly the partitions present in its
output and a rerun of the same input leaves the table unchanged (no duplicate rows on retry).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.sources.schemas import OUTBOX_SCHEMA

#: Partitions that a task of ``land_partitions`` writes at once.
OPEN_PARTITIONS = 100


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table under its declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def table_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def ensure_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]
) -> None:
    """Create an empty partitioned table at ``path`` if there is none yet.

    Appending zero rows creates the folder without touching anything already in it.
    """
    if not table_exists(spark, path, schema):
        empty = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        empty.coalesce(1).write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; leave all others untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Have ``key`` set to ``value`` for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def land_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """``overwrite_partitions`` for many rows that are in no order.

    A task keeps a file open for each of up to ``OPEN_PARTITIONS`` partitions and passes its rows on as they come. It
    holds their encoded columns, not the rows themselves, as it would to sort them. Of more partitions, it sorts the rest.
    """
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS)):
        overwrite_partitions(df, path, partition_by)


def write_outbox(texts: DataFrame, path: str, kind: str, run_key: str) -> None:
    """Write report or alert texts for one run; rerunning the same run replaces its texts, also by none.

    ``texts`` has columns ``item``, ``ts`` and ``text``. Rows land in the partition
    ``(kind, run_key)``, so delivery can pick up each run once.
    """
    spark = texts.sparkSession
    ensure_table(spark, path, OUTBOX_SCHEMA, ["kind", "run_key"])
    out = texts.select(
        F.col("item").cast("string"),
        F.col("ts").cast("timestamp_ntz"),
        F.col("text").cast("string"),
    )
    out.coalesce(1).write.mode("overwrite").parquet(f"{path}/kind={kind}/run_key={run_key}")


def read_outbox(spark: SparkSession, path: str, kind: str | None = None, run_key: str | None = None) -> DataFrame:
    out = read_table(spark, path, OUTBOX_SCHEMA)
    if kind is not None:
        out = out.where(F.col("kind") == kind)
    if run_key is not None:
        out = out.where(F.col("run_key") == run_key)
    return out
