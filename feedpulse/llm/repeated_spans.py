"""Remove later copies of repeated word spans, found in a de Bruijn graph of the corpus.

Every window of ``WINDOW`` words is an edge between the runs of words it starts and ends with. Edges in
a row that share their pivot, the smallest hash of ``PIVOT`` words in the window, travel as one
segment, and equal edges meet because their pivots are equal. Of equal edges the one that starts
first in the corpus is the source. Edges that follow each other both in a document and in its source form
one unbranched path, and the paths are what is cut from the later copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.common import read_table, text_slices

WINDOW, PIVOT = 20, 4
DOCUMENT = ("doc_id", "text_hash")
#: Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def text_hash() -> Column:
    """Tells documents apart that share an id; short, as every segment carries it."""
    return F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1)).cast("int").alias("text_hash")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, one after the other, and the document each word is in."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = split.flatten().dictionary_encode()
    document = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(split)))
    table = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in words.dictionary.to_pylist()], np.uint64)
    empty = np.array([not w for w in words.dictionary.to_pylist()], bool)
    codes = np.asarray(words.indices)
    kept = ~empty[codes] if len(codes) else np.zeros(0, bool)
    return table[codes[kept]] if len(codes) else table[:0], document[kept]


def run_hashes(words: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all runs of the given lengths, each array as long as ``words``, padded with the last."""
    size = len(words)
    powers = np.cumprod(np.full(size, BASE, np.uint64))
    back = np.cumprod(np.full(size, INVERSE, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers)))
    found = []
    for length in lengths:
        mixed = (sums[np.minimum(np.arange(size) + length, size)] - sums[:-1]) * back
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        found.append(mixed ^ (mixed >> np.uint64(32)))
    return found


def later_copies(edges: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For edges in corpus order, the place of the first equal edge (its own for a first one)."""
    order = np.lexsort((pivots, edges))
    new = np.ones(len(edges), bool)
    new[1:] = (edges[order][1:] != edges[order][:-1]) | (pivots[order][1:] != pivots[order][:-1])
    first = np.empty(len(edges), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(edges) else order
    return first


def in_corpus_order(rows: pa.RecordBatch | pa.Table, order: list[str]) -> tuple[pa.RecordBatch | pa.Table, np.ndarray]:
    """Sort rows, nulls first, and number their documents; repeated rows share a number."""
    rows = rows.take(pc.sort_indices(rows, [(name, "ascending") for name in order], null_placement="at_start"))
    number = np.zeros(len(rows), np.int64)
    for name in DOCUMENT:
        codes = pa.chunked_array([rows[name]] if isinstance(rows, pa.RecordBatch) else rows[name].chunks, rows[name].type)
        codes = np.asarray(codes.combine_chunks().dictionary_encode("encode").indices)
        number[1:] += codes[1:] != codes[:-1]
    return rows, np.cumsum(number > 0)


def _breaks(*columns: np.ndarray) -> np.ndarray:
    """Where a run ends and the next begins: a column takes another value."""
    if not len(columns[0]):
        return np.empty(0, np.int64)
    change = np.zeros(len(columns[0]), bool)
    change[0] = True
    for column in columns:
        change[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(change)


def corpus_segments(docs: DataFrame) -> DataFrame:
    """Segments of edges by pivot, and the later copies that a batch of documents already shows.

    Equal edges of a batch are sent on once, so a passage that fills a third of the corpus reaches
    its task once per batch.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in rows:
            for batch in text_slices(whole, 2):
                batch, same = in_corpus_order(batch, ["doc_id", "text_hash"])
                words, document = word_hashes(batch.column(2))
                if len(words) < WINDOW:
                    continue
                edges, pivots = run_hashes(words, (WINDOW, PIVOT))
                for step in (1, 2, 4, 8, 1):  # the smallest of 2, 4, 8, 16 and then all 17 runs in a window
                    pivots = np.minimum(pivots, pivots[np.minimum(np.arange(len(pivots)) + step, len(pivots) - 1)])
                place = np.arange(len(words)) - np.searchsorted(document, document)
                at = np.flatnonzero(document[: len(words) - WINDOW + 1] == document[WINDOW - 1 :])
                edges, pivots, document, place = edges[at], pivots[at], document[at], place[at]
                first = later_copies(edges, pivots)
                own = np.arange(len(at))
                copy = (same[document[first]] != same[document]) | (place[first] != place)
                starts = _breaks(pivots * ~copy, document, place - own, np.where(copy, own - first, -1))
                ends = np.append(starts[1:], len(at))
                lead, copied = first[starts], copy[starts]
                blob = pa.Array.from_buffers(
                    pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts * 8, len(at) * 8).astype(np.int32)), pa.py_buffer(edges)]
                )
                documents = batch.select([0, 1]).take(pa.array(document[starts]))
                source = batch.column(0).take(pa.array(document[lead], mask=~copied))
                # Settled copies need no other edges, so they are dealt by document.
                dealt = np.where(copied, np.asarray(documents.column(1)), (pivots[starts] >> np.uint64(33)).astype(np.int64)).astype(np.int32)
                yield pa.record_batch(
                    [
                        pa.array(dealt), *documents.columns, pa.array(place[starts].astype(np.int32)),
                        pa.array((ends - starts).astype(np.int32)), pc.if_else(pa.array(copied), pa.scalar(None, pa.binary()), blob),
                        source, pa.array(place[lead].astype(np.int32), mask=~copied),
                    ],
                    ["pivot", "doc_id", "text_hash", "start", "edges", "segment", "source_id", "source_start"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"pivot int, doc_id {kind}, text_hash int, start int, edges int, segment binary, source_id {kind}, source_start int"
    return docs.select("doc_id", text_hash(), "text").mapInArrow(batches, schema)


def copied_segments(segments: DataFrame) -> DataFrame:
    """Runs of edges that have an equal edge earlier in the corpus, with where that source starts."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in rows:
            known = batch.filter(pc.is_null(batch.column("segment")))
            if len(known):
                yield known.select(names)
            waiting.append(batch.filter(pc.is_valid(batch.column("segment"))))
        table = pa.Table.from_batches(waiting) if waiting else None
        if table is None or not len(table):
            return
        table, same = in_corpus_order(table, ["doc_id", "text_hash", "start"])
        counts = np.asarray(table["edges"])
        edges = np.frombuffer(b"".join(table["segment"].to_pylist()), np.uint64)
        row = np.repeat(np.arange(len(table)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.asarray(table["start"])[row]
        first = later_copies(edges, np.asarray(table["pivot"])[row])
        copy = np.flatnonzero((same[row[first]] != same[row]) | (place[first] != place))
        first = first[copy]
        starts = _breaks(row[copy], row[first], place[copy] - np.arange(len(copy)), place[first] - np.arange(len(copy)))
        ends = np.append(starts[1:], len(copy))[: len(starts)]
        document, source = pa.array(row[copy][starts]), pa.array(row[first][starts])
        columns = [
            table["doc_id"].take(document), table["text_hash"].take(document), pa.array(place[copy][starts].astype(np.int32)),
            pa.array((ends - starts).astype(np.int32)), table["doc_id"].take(source), pa.array(place[first][starts].astype(np.int32)),
        ]
        yield from pa.table(columns, names).to_batches()

    names = ["doc_id", "text_hash", "start", "edges", "source_id", "source_start"]
    kinds = dict(segments.dtypes)
    return segments.repartition("pivot").mapInArrow(batches, ", ".join(f"{n} {kinds[n]}" for n in names))


def repeated_paths(docs: DataFrame) -> DataFrame:
    """Spans of at least ``WINDOW`` words that also start earlier in the corpus.

    Returns ``doc_id, text_hash, start, words, source_id, source_start``: ``words`` words from word ``start`` on
    also stand at ``source_start`` of document ``source_id``. Earlier means a smaller ``doc_id`` (null first), or a
    smaller start in the same document; spans may overlap.
    """
    runs = copied_segments(corpus_segments(docs))
    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    shift = F.col("source_start") - F.col("start")
    follows = (
        (F.lag(F.col("start") + F.col("edges")).over(in_order) == F.col("start"))
        & F.lag("source_id").over(in_order).eqNullSafe(F.col("source_id"))
        & (F.lag(shift).over(in_order) == shift)
    )
    paths = runs.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_path", F.sum("_new").over(in_order))
    return paths.groupBy("doc_id", "text_hash", "_path").agg(
        F.min("start").alias("start"),
        (F.sum("edges") + WINDOW - 1).cast("int").alias("words"),
        F.first("source_id").alias("source_id"),
        F.min("source_start").alias("source_start"),
    ).drop("_path")


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without its later copies of repeated spans.

    ``kept`` holds the remaining words, joined by one space. Null, empty and short texts lose nothing. Rows
    with the same id and text are one document for the search and are treated alike; other columns
    are ignored; an empty table gives no rows.
    """
    spans = repeated_paths(docs).groupBy(F.struct("doc_id", "text_hash").alias("document")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("words").alias("words")
    )

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=1).compress
        return texts.map(lambda text: compress((text or "").encode()))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(packed: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        rows = []
        for text, begin, length in zip(packed, starts, lengths):
            words = unpack(text).split()
            kept = words
            if begin is not None:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + length, -1)
                kept = [word for word, gone in zip(words, np.cumsum(change).tolist()) if not gone]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    # Texts meet their spans in a shuffle; packed, they take two thirds of the space there.
    keyed = docs.select("doc_id", pack("text").alias("packed"), F.struct("doc_id", text_hash()).alias("document"))
    joined = keyed.join(spans, "document", "left").select("doc_id", cut("packed", "starts", "words").alias("cut"))
    return joined.select("doc_id", "cut.*")


def deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without later copies of spans of 20 words or more, as counts and a digest."""
    kept = drop_repeated_spans(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
