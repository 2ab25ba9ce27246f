"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Trees are fitted on a bounded sample; every vector is then filed in one leaf of each tree. A query
goes down all trees at once: one priority queue holds the branches it passed by, nearest splitting
plane first, until it has collected its leaves. Queries meet the vectors of their leaves in cells
of neighbouring leaves, where the exact cosine ranks them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.common import Scratch, read_table
from feedpulse.llm.vectors import best_rows, first_copies, query_rows, usable_vectors

#: Neighbouring leaves that are searched in one group.
CELL_BITS = 6


class Forest:
    """Complete binary trees: node ``i`` splits at ``planes[t, i] . x > offsets[t, i]`` into ``2i+1, 2i+2``."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.depth, inner = depth, 2**depth - 1
        self.planes = np.zeros((trees, inner, sample.shape[1]))
        self.offsets = np.zeros((trees, inner))
        for tree in range(trees):
            members = [np.arange(len(sample))]
            for node in range(inner):
                here = members[node]
                pair = sample[random.choice(here, 2)] if len(here) else np.zeros((2, sample.shape[1]))
                plane = pair[0] - pair[1]
                if not plane.any():
                    plane = random.normal(size=sample.shape[1])
                plane = plane / np.linalg.norm(plane)
                along = sample[here] @ plane
                middle = np.median(along) if len(here) else 0.0
                self.planes[tree, node], self.offsets[tree, node] = plane, middle
                members += [here[along <= middle], here[along > middle]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, as an array (vectors, trees)."""
        found = np.zeros((len(vectors), len(self.planes)), np.int64)
        for tree, (planes, offsets) in enumerate(zip(self.planes, self.offsets)):
            node = found[:, tree]
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", vectors, planes[node]) > offsets[node]
                node[:] = 2 * node + 1 + right
        return found - (2**self.depth - 1)

    def search(self, vector: np.ndarray, visits: int) -> dict[int, list[int]]:
        """The ``visits`` leaves nearest to a vector over all trees, as lists by tree."""
        margins = self.planes @ vector - self.offsets
        queue = [(0.0, tree, 0) for tree in range(len(self.planes))]
        found: dict[int, list[int]] = {}
        inner = 2**self.depth - 1
        while queue and visits:
            passed, tree, node = heappop(queue)
            while node < inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + int(margin > 0)
                heappush(queue, (max(passed, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.setdefault(tree, []).append(node - inner)
            visits -= 1
        return found


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as a double matrix."""
    flat = np.asarray(pa.chunked_array(vectors.flatten() if isinstance(vectors, pa.ChunkedArray) else [vectors.flatten()]))
    return flat.astype(np.float64).reshape(len(vectors), -1)


def nearest_in_cell(k: int):
    """Rank the vectors of a cell for each query that visits some of its leaves."""

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(members):
            members = members.sort_by("leaf")
            ids, leaf = np.asarray(members["vec_id"]), np.asarray(members["leaf"])
            vectors, asked = _matrix(members["embedding"].combine_chunks()), _matrix(queries["embedding"].combine_chunks())
            sizes, lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), np.sqrt(np.einsum("ij,ij->i", asked, asked))
            for row, (query, leaves) in enumerate(zip(queries["query_id"].to_pylist(), queries["leaves"].to_pylist())):
                spans = zip(np.searchsorted(leaf, leaves), np.searchsorted(leaf, leaves, "right"))
                near = np.concatenate([np.arange(a, b) for a, b in spans])
                near = near[ids[near] != query]
                score = np.einsum("ij,j->i", vectors[near], asked[row]) / (sizes[near] * lengths[row])
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(
    table: DataFrame,
    queries: DataFrame,
    scratch: Scratch,
    k: int = 5,
    trees: int = 16,
    leaf_size: int = 128,
    share: float = 0.08,
    least_visits: int = 64,
    sample_size: int = 20_000,
) -> DataFrame:
    """For each query the ``k`` most cosine-similar other rows that the forest finds.

    ``table`` and ``queries`` hold ``vec_id, embedding``; returns ``query_id, rank, vec_id, score``. Trees
    are fitted on ``sample_size`` vectors at most, all vectors are indexed, and a query visits
    ``share`` of all leaves (at least ``least_visits``): more leaves, more recall. Ties go to the smaller
    ``vec_id``. Vectors that are null, zero, not finite or not of the sample's usual length take no
    part; repeated ids are ranked once; without vectors the result is empty.
    """
    spark = table.sparkSession
    vectors = scratch.save(first_copies(usable_vectors(table), "embedding", k), "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("embedding").toArrow()
    lengths = np.asarray(pc.list_value_length(sample["embedding"])) if len(sample) else np.array([1])
    size = int(np.bincount(lengths).argmax())
    fitted = _matrix(sample.filter(pa.array(lengths == size))["embedding"].combine_chunks()) if len(sample) else np.zeros((1, 1))
    fitted = fitted / np.linalg.norm(fitted, axis=1, keepdims=True).clip(1e-300)
    depth = int(np.ceil(np.log2(max(1, min(vectors.count() / leaf_size, len(fitted) / 8)))))
    forest = spark.sparkContext.broadcast(Forest(fitted, trees, depth))
    visits = max(least_visits, int(np.ceil(share * trees * 2**depth)))
    of_size = F.size("embedding") == size

    def unit(batch: pa.RecordBatch) -> np.ndarray:
        rows = _matrix(batch.column("embedding"))
        return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]

    def filed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if len(batch):
                for tree, leaf in enumerate(forest.value.leaves(unit(batch)).T):
                    cell = (tree << 32) + (leaf >> CELL_BITS)
                    yield pa.record_batch([pa.array(cell), pa.array(leaf), *batch.columns], ["cell", "leaf", *batch.schema.names])

    def asked(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out: list[tuple[int, int, list[int]]] = []
            for row, vector in enumerate(unit(batch)):
                cells: dict[int, list[int]] = {}
                for tree, leaves in forest.value.search(vector, visits).items():
                    for leaf in leaves:
                        cells.setdefault((tree << 32) + (leaf >> CELL_BITS), []).append(leaf)
                out += [(row, cell, leaves) for cell, leaves in cells.items()]
            if out:
                row, cell, leaves = zip(*out)
                taken = batch.take(pa.array(row))
                lists = pa.array(leaves, pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(cell), lists, *taken.columns], ["cell", "leaves", "query_id", "embedding"])

    kind = dict(table.dtypes)["embedding"]
    index = vectors.where(of_size).mapInArrow(filed, f"cell long, leaf long, vec_id long, embedding {kind}")
    wanted = usable_vectors(queries).where(of_size).dropDuplicates(["vec_id"])
    wanted = wanted.mapInArrow(asked, f"cell long, leaves array<long>, query_id long, embedding {kind}")
    found = (
        wanted.groupBy("cell")
        .cogroup(index.groupBy("cell"))
        .applyInArrow(nearest_in_cell(k), "query_id long, vec_id long, score double")
    )
    ranked = best_rows(found.dropDuplicates(["query_id", "vec_id"]), k, [F.desc("score"), "vec_id"])
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth vector."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(table, query_rows(table), Scratch(spark, "forest"))
