"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at small bit distance.

Links are found with multi-index hashing. Two fingerprints that differ in at most three bits
differ in at most one bit of their upper or their lower half. So each half of every distinct
fingerprint is stored in a table, and looked up there under itself and under its neighbours at one
bit; the full distance decides. Of two halves that differ in one bit, only the one with the bit
set looks the other up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.common import Scratch, connected_components, read_table

HALF = 32
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority of the XXH64 bits (seed 42) of the text's word shingles, as an unsigned integer.

    A-Z count as a-z. A text of fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    joined, ones = b" ".join(words), np.zeros(64, np.int64)
    for at in range(0, len(ends), BLOCK):
        block = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in block])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(ends)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (64 bits in a long) for every row of ``docs``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, fingerprint long")


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints within ``max_bits`` (at most three) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves looked up at one bit cover distances up to 3")
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF)
    halves = prints.select("fingerprint", F.posexplode(F.array(low, high)).alias("half", "value"))
    bits = F.filter(
        F.array(*[F.lit(1 << i) for i in range(HALF)]), lambda bit: F.col("value").bitwiseAND(bit) != 0
    )
    ball = F.concat(F.array("value"), F.transform(bits, lambda bit: F.col("value").bitwiseXOR(bit)))
    probes = halves.select(F.col("fingerprint").alias("a"), "half", F.explode(ball).alias("value"))
    table = halves.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    same = (probes["half"] == table["half"]) & (probes["value"] == table["value"]) & (F.col("a") != F.col("b"))
    return probes.join(table, same & near).select("a", "b")


def near_duplicates(docs: DataFrame, scratch: Scratch, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every row of ``docs (doc_id, text, ...)``.

    Returns ``doc_id, fingerprint, component_id``; ``component_id`` is the smallest ``doc_id`` that
    can be reached over links of at most ``max_bits`` bits. Texts without words (null, empty,
    blank) have fingerprint 0 and are linked like any other. Copies share one fingerprint and are
    linked once, whatever their number. Repeated rows stay; a null ``doc_id`` joins a group but
    never names it. Other columns are ignored; an empty table gives no rows.
    """
    prints = scratch.save(with_fingerprints(docs, shingle), "fingerprints")
    links = fingerprint_links(prints.select("fingerprint").distinct(), max_bits)
    groups = connected_components(links, scratch).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    rooted = scratch.save(rooted.select("fingerprint", "root", "first"), "roots")
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, scratch: Scratch, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Of repeated rows one stays. A group without any ``doc_id`` keeps its rows, one for each text.
    """
    groups = near_duplicates(docs, scratch, shingle, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.struct("doc_id").alias("_doc")).distinct()
    chosen = docs.withColumn("_doc", F.struct("doc_id")).join(kept, "_doc", "left_semi")
    return chosen.dropDuplicates(["_doc", "text"]).select(*docs.columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on three-word shingles at up to three bits."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), Scratch(spark, "simhash"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
