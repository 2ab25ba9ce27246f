"""Exact nearest neighbours of 64-bit codes by Hamming distance, with incremental multi-index hashing.

A code is stored under each of its four 16-bit segments. Radius by radius, a query looks up all
segment values within that many bits of its own. A code not met by radius r differs in at least r + 1
bits in each of the four segments, so everything within 4r + 3 bits is known by then. A query stops as soon as its k-th distance is covered; only the others
go on to the next radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.common import Scratch, read_table
from feedpulse.llm.vectors import best_rows, first_copies, query_rows, usable_vectors

SEGMENTS, BITS = 4, 16
#: Codes of one segment table that are searched together.
BLOCK_ROWS = 1 << 18


def ball(radius: int) -> np.ndarray:
    """Masks that flip exactly ``radius`` bits of a segment."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)], np.uint64)


def segment_values(codes: np.ndarray) -> np.ndarray:
    """The segments of unsigned codes, as an array (segments, codes)."""
    return np.stack([(codes >> np.uint64(BITS * s)) & np.uint64(0xFFFF) for s in range(SEGMENTS)])


def look_up(k: int):
    """Search one block of one segment table at the queries' radius."""

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(members):
            segment, radius = queries["segment"][0].as_py(), queries["radius"][0].as_py()
            ids, codes = np.asarray(members["vec_id"]), np.asarray(members["code"]).view(np.uint64)
            values = segment_values(codes)[segment]
            order = np.lexsort((ids, values))
            ids, codes, values = ids[order], codes[order], values[order]
            edges = np.searchsorted(values, np.arange((1 << BITS) + 1, dtype=np.uint64))
            masks = ball(radius)
            asked = np.asarray(queries["code"]).view(np.uint64)
            for query, code, own in zip(np.asarray(queries["query_id"]), asked, segment_values(asked)[segment]):
                wanted = (own ^ masks).astype(np.int64)
                starts, counts = edges[wanted], edges[wanted + 1] - edges[wanted]
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                met = np.repeat(starts, counts) + within
                differs = codes[met] ^ code
                # Each code counts in the first of its nearest segments, so it is met once in all radii.
                apart = np.bitwise_count(segment_values(differs))
                new = (apart.argmin(axis=0) == segment) & (apart[segment] == radius) & (ids[met] != query)
                distance, near = np.bitwise_count(differs[new]).astype(np.int64), ids[met[new]]
                best = np.lexsort((near, distance))[:k]
                found.append((np.full(len(best), query), near[best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "distance"])

    return search


def nearest_codes(table: DataFrame, queries: DataFrame, scratch: Scratch, k: int = 5) -> DataFrame:
    """For each query the ``k`` rows with the fewest differing bits, all of them verified and none missed.

    ``table`` and ``queries`` hold ``vec_id, code`` (64 bits in a long); returns ``query_id, rank, vec_id,
    distance`` with ties by the smaller ``vec_id``. A query's own id is no answer; with fewer than ``k``
    other rows all are returned. Null ids or codes take no part; repeated rows count once.
    """
    rows = table.select("vec_id", "code").dropna().distinct()
    codes = scratch.save(first_copies(rows, "code", k), "codes")
    blocks = 1 + codes.count() // BLOCK_ROWS
    segments = F.explode(F.array(*[F.lit(s) for s in range(SEGMENTS)])).alias("segment")
    index = codes.select("vec_id", "code", segments, F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"))
    pending = scratch.save(queries.select(F.col("vec_id").alias("query_id"), "code").dropna().distinct(), "pending-0")
    best = done = None
    for radius in range(BITS + 1):
        every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
        asked = pending.select("query_id", "code", F.lit(radius).alias("radius"), segments).select("*", every_block)
        found = (
            asked.groupBy("segment", "block")
            .cogroup(index.groupBy("segment", "block"))
            .applyInArrow(look_up(k), "query_id long, vec_id long, distance long")
        )
        if best is not None:
            found = found.union(best.drop("rank").join(pending, "query_id", "left_semi"))
        best = scratch.save(best_rows(found, k, ["distance", "vec_id"]), f"best-{radius}")
        covered = F.col("distance") <= SEGMENTS * radius + SEGMENTS - 1
        final = best.where((F.col("rank") == k) & covered).select("query_id")
        if radius == BITS:
            final = pending.select("query_id")
        finished = best.join(final, "query_id", "left_semi")
        done = finished if done is None else done.union(finished)
        pending = scratch.save(pending.join(final, "query_id", "left_anti"), f"pending-{radius + 1}")
        if pending.isEmpty():
            break
    return done.select("query_id", "rank", "vec_id", "distance")


def sign_codes(table: DataFrame, seed: int = 23) -> DataFrame:
    """``vec_id`` and a 64-bit ``code`` per usable vector: the sides of 64 random planes it lies on."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in rows:
            codes = []
            for vector in batch.column("embedding"):
                values = np.asarray(vector.values, dtype=np.float64)
                if len(values) not in planes:
                    planes[len(values)] = np.random.default_rng(seed).normal(size=(len(values), 64))
                codes.append(np.packbits(values @ planes[len(values)] > 0).view(">i8")[0])
            yield pa.record_batch([batch.column("vec_id"), pa.array(codes, pa.int64())], ["vec_id", "code"])

    return usable_vectors(table).mapInArrow(batches, "vec_id long, code long")


def code_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest codes of ``embeddings`` for every fiftieth vector."""
    scratch = Scratch(spark, "hamming")
    codes = scratch.save(sign_codes(read_table(spark, data_dir, "embeddings")), "sign-codes")
    return nearest_codes(codes, query_rows(codes), scratch)
