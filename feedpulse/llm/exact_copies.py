"""Exact duplicates: texts that are equal but for the case of A-Z, with frequent texts handled apart.

A text that a large share of all rows carries would send its rows to one task. So the frequent ones are
found first: every task counts digests with a fixed number of Misra-Gries counters, and the merged
counters hold every digest with more than one in ``COUNTERS + 1`` of all rows. Their rows are then counted
exactly, and the row to keep of each is sent to all tasks, which settle those rows where they are. The
rows of all other digests meet in an ordinary shuffle, in groups too small to hold up a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.common import Scratch, free_names, read_table

#: Counters per task, and the most digests that are ever sent to all tasks (under 100 KB).
COUNTERS = 1000


def count_frequent(keys: np.ndarray, times: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Misra-Gries: at most ``counters`` keys with counts, each too low by the same amount at most.

    When there are more keys, the count of the first that finds no counter is taken off all.
    """
    keys, place = np.unique(keys, return_inverse=True)
    times = np.bincount(place, times, len(keys)).astype(np.int64)
    if len(keys) > counters:
        times -= np.partition(times, -counters - 1)[-counters - 1]
    return keys[times > 0], times[times > 0]


def frequent_keys(table: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of the long column ``key``, with all that over 1 in ``counters + 1`` rows have."""

    def tally(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in rows:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            both = zip(held, (keys, np.ones(len(keys), np.int64)))
            held = count_frequent(*map(np.concatenate, both), counters)
        yield pa.record_batch(list(map(pa.array, held)), ["key", "times"])

    counted = table.select("key").where("key is not null").mapInArrow(tally, "key long, times long")
    return counted.groupBy("key").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "key").limit(counters).select("key")


def copy_groups(docs: DataFrame, scratch: Scratch, counters: int = COUNTERS) -> DataFrame:
    """``doc_id, digest, keep_id, group_size, kept`` for every row of ``docs (doc_id, text, ...)``.

    ``digest`` is the SHA-256 of the text with A-Z in lower case; null counts as the empty text. Of equal texts
    the row with the largest ``doc_id`` is kept, a null id being the smallest; where rows repeat an id and a
    text, one of them is. Other columns are ignored, and an empty table gives no rows.
    """
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = scratch.save(rows.withColumn("key", F.xxhash64("digest")), "digests")

    group = [F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")]
    # Written once: at most ``counters`` keys, so what all tasks receive has a fixed bound.
    frequent = F.broadcast(scratch.save(frequent_keys(rows, counters), "frequent"))
    winners = scratch.save(rows.join(frequent, "key", "left_semi").groupBy("digest").agg(*group), "winners")
    settled = rows.join(F.broadcast(winners), "digest")
    others = rows.join(frequent, "key", "left_anti")
    same = Window.partitionBy("digest")
    shuffled = others.select("*", *(c.over(same).alias(n) for c, n in ((F.max(F.struct("doc_id", "row")), "winner"), (F.count("*"), "group_size"))))
    return settled.select(shuffled.columns).union(shuffled).select(
        "doc_id", "digest", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("winner.row") == F.col("row")).alias("kept")
    )


def drop_exact_copies(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``copy_groups`` decides; all columns stay."""
    doc, digest = free_names(docs, 2)
    kept = copy_groups(docs, scratch).where("kept").select(F.struct("doc_id", "digest").alias(doc))
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    keyed = docs.withColumn(doc, F.struct("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")))
    return keyed.join(kept, doc, "left_semi").dropDuplicates([doc]).select(*docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of ``documents`` stands for each, how many have its text, and whether it stays."""
    groups = copy_groups(read_table(spark, data_dir, "documents"), Scratch(spark, "exact-copies"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
