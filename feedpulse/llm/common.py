"""Helpers shared by the corpus operators: scratch tables, table reads and Spark components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_root, delete_at_exit, ship_package, table_path

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

#: Spark's setting for the bytes of a batch that it sends to a Python worker, and its value for long texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


class Scratch:
    """Tables written once under the shared checkpoint folder, to cut lineage.

    Later steps read the written files, so a lost executor never sends a job back to the start.
    While a table is written, Python workers get their rows in small batches: an executor holds
    several copies of each worker's batch, and 10,000 long texts in one would take most of its memory.
    ``drop`` removes a table that no later step reads; whatever is left goes when the
    application ends. Only folders written by this object are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"

    def _folder(self, path: str):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(BATCH_SETTING)
        self.spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(BATCH_SETTING, before)
        delete_at_exit(self.spark, self.root)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        files, folder = self._folder(f"{self.root}/{name}")
        files.delete(folder, True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def free_names(df: DataFrame, many: int) -> list[str]:
    """Column names that ``df`` does not have, whatever the case."""
    taken = {name.lower() for name in df.columns}
    return list(islice((name for name in map("work_{}".format, count()) if name not in taken), many))


def _slices(batch: pa.RecordBatch, sizes: pa.Array, size: int) -> Iterator[pa.RecordBatch]:
    piece = np.cumsum(np.asarray(sizes.fill_null(0), dtype=np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_slices(batch: pa.RecordBatch, column: int, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a piece hold about ``size`` bytes."""
    return _slices(batch, pc.binary_length(batch.column(column)), size)


def list_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the lists of a piece hold about ``size`` values."""
    return _slices(batch, pc.list_value_length(batch.column(column)), size)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Components of an undirected graph given as edges ``(a, b)`` of comparable ids.

    Returns ``(node, component)`` for every node that has an edge to another node; ``component``
    is the smallest id that can be reached. Edges are rewired towards smaller neighbours, first
    those to larger nodes and then those to smaller ones, until every edge points at its
    component's smallest id. The number of rounds grows with the logarithm of the path lengths;
    each round is two grouped minima and two joins, and no node's edges meet in one task.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = scratch.save(ordered.distinct(), "edges-0")
    before, step = None, 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = scratch.save(larger.distinct(), f"wide-{step}")
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        smaller = wide.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = scratch.save(smaller.union(lowest).distinct(), f"edges-{step + 1}")
        scratch.drop(f"wide-{step}")
        scratch.drop(f"edges-{step}")
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        edges, step = after, step + 1
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
