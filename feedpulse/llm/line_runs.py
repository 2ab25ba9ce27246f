"""Delete later copies of repeated runs of lines.

Every line is a suffix of its document's sequence of line ids. Prefix doubling names what the first
1, 2, 4, ... lines of a suffix are: the name of twice the length is the pair of the names of its two
halves, and suffixes whose name occurs once drop out. Suffixes that share a name form an interval of
common prefix. The prefixes that matter are the shortest ones with enough words to count as a passage,
both from each line on and up to each line: every line of a longer repeated run is in one of these
that lies within the run. Their first copy stays, and overlapping later copies join to the maximal
run that goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.common import Scratch, read_table, text_slices

#: A document is an id and the hash of its text, so that rows that share an id do not mix.
DOC = ["doc_id", "text_hash"]


def corpus_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line that is not blank: its place among those, its id, and the lines it takes from
    there to reach ``min_words`` words (null if the text ends before).

    Passages of ``depth`` to ``longest`` lines start there: the shortest one, and those that are the shortest
    up to their last line.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in rows for piece in text_slices(whole, 2)):
            columns: list[list] = [[], [], [], [], [], [], []]
            for row, text in enumerate(batch.column(2).to_pylist()):
                lines = [(n, line.split()) for n, line in enumerate((text or "").split("\n"))]
                lines = [(n, words) for n, words in lines if words]
                up_to = np.cumsum([0] + [len(words) for _, words in lines])
                ends = np.searchsorted(up_to, up_to[:-1] + min_words)
                stops = np.maximum(ends, np.append(ends[1:], len(up_to)) - 1)
                joined = [" ".join(words).encode() for _, words in lines]
                for column, values in zip(columns, (
                    [row] * len(lines), range(len(lines)), [n for n, _ in lines],
                    [int(e) - i if e < len(up_to) else None for i, e in enumerate(ends)],
                    [int(e) - i if e < len(up_to) else None for i, e in enumerate(stops)],
                    [xxhash.xxh64_intdigest(line, 1) - (1 << 63) for line in joined],
                    [xxhash.xxh64_intdigest(line, 2) - (1 << 63) for line in joined],
                )):
                    column.extend(values)
            document = batch.select([0, 1]).take(pa.array(columns[0], pa.int64()))
            kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [*document.columns, *(pa.array(c, k) for c, k in zip(columns[1:], kinds))],
                ["doc_id", "text_hash", "place", "line", "depth", "longest", "name", "proof"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, place int, line int, depth int, longest int, name long, proof long"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(batches, schema)


def repeated(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """The rows whose name occurs more than once."""
    shared = suffixes.groupBy(*by).count().where("count > 1").drop("count")
    return suffixes.join(shared, by, "left_semi")


def extended(suffixes: DataFrame, named: DataFrame, ahead: str) -> DataFrame:
    """Pair each suffix's name with the name that stands ``ahead`` lines further in its document."""
    then = named.select(
        F.struct(*DOC).alias("doc"), F.col("place").alias("at"), F.col("name").alias("name_2"), F.col("proof").alias("proof_2")
    )
    pairs = suffixes.withColumn("doc", F.struct(*DOC)).withColumn("at", F.expr(f"place + {ahead}")).join(then, ["doc", "at"])
    return pairs.withColumns(
        {"name": F.xxhash64("name", "name_2"), "proof": F.xxhash64("proof_2", "proof")}
    ).select(suffixes.columns)


def repeated_runs(docs: DataFrame, scratch: Scratch, min_words: int = 10) -> DataFrame:
    """Later copies of repeated runs, as maximal runs ``doc_id, text_hash, lines`` (line numbers from 0).

    A run counts from ``min_words`` words on. The first copy is the one with the smallest ``doc_id``, and in
    a document the first. Lines are compared by their words; blank lines are passed over.
    """
    named = scratch.save(corpus_lines(docs, min_words), "lines")
    lines, length, passages = named.select(*DOC, "place", "line"), 1, None
    named = scratch.save(repeated(named.drop("line"), ["name", "proof"]).distinct(), "names-1")
    while True:
        # Prefixes between this length and its double are covered by two overlapping names.
        due = named.where((F.col("longest") >= length) & (F.col("depth") < 2 * length)).withColumn(
            "depth", F.explode(F.sequence(F.greatest("depth", F.lit(length)), F.least("longest", F.lit(2 * length - 1))))
        )
        due = due if length == 1 else extended(due, named, f"depth - {length}")
        passages = due if passages is None else passages.union(due)
        if 2 * length > min_words:
            break
        doubled = extended(named, named, str(length))
        length *= 2
        named = scratch.save(repeated(doubled, ["name", "proof"]), f"names-{length}")
    passages = scratch.save(passages, "passages")
    place = F.struct("doc_id", "text_hash", "place")
    firsts = passages.groupBy("depth", "name", "proof").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    later = passages.join(firsts.where("copies > 1"), ["depth", "name", "proof"]).where(place > F.col("first"))
    gone = later.select(*DOC, F.explode(F.expr("sequence(place, place + depth - 1)")).alias("place")).distinct()
    gone = gone.withColumn("doc", F.struct(*DOC)).select("doc", "place")
    lost = lines.withColumn("doc", F.struct(*DOC)).join(gone, ["doc", "place"], "left_semi")
    return lost.groupBy(*DOC).agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, scratch: Scratch, min_words: int = 10) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines; all columns and other lines stay.

    A document that loses all its words to earlier copies goes; one that never had any stays, as does
    any document without a repeated run, unchanged. Rows with the same id and text are one document for
    the search and are treated alike. ``n_chars``, if there is such a column, follows the text. An empty
    table gives an empty one.
    """
    runs = repeated_runs(docs, scratch, min_words).select(F.struct(*DOC).alias("_doc"), F.col("lines").alias("_lines"))

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, lines: pd.Series) -> pd.Series:
        def cut(text: str, gone: np.ndarray) -> str | None:
            gone = set(gone.tolist())
            kept = "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)
            return kept if kept.split() else None

        return pd.Series([t if n is None else cut(t, n) for t, n in zip(texts, lines)], dtype=object)

    keyed = docs.withColumn("_doc", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    joined = keyed.join(runs, "_doc", "left").withColumn("_kept", remaining("text", "_lines"))
    joined = joined.where(F.col("_lines").isNull() | F.col("_kept").isNotNull())
    changed = {"text": F.col("_kept")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(F.length("_kept").cast(kind))
    return joined.withColumns(changed).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without later copies of repeated line runs of ten words or more."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"), Scratch(spark, "line-runs"))
