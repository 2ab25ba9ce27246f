"""Fixity audit of web archives: find damaged WARC records by comparing hash trees of two replicas.

Each record is hashed. Per volume, the hashes of the records whose ids fall in one range are hashed
together, in order, and sixteen neighbouring ranges make one range of the next level, up to one root
per volume. Replicas with equal roots hold equal records. For the others, only branches whose hashes
differ are followed down, to the records that were altered or lost. A lost or resized record moves all
later ones of its volume, so offsets tell where a record lies but take no part in the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.common import Scratch

#: Records of a leaf range, on average at most, and ranges that make one of the next level, as powers of two.
LEAF_BITS, FAN_BITS = 3, 4


def warc_record(page_id: Column, url: Column, html: Column, date: str = "1970-01-01T00:00:00Z") -> Column:
    """A WARC/1.1 resource record holding the page; null fields are left empty."""
    name = F.md5(F.coalesce(page_id.cast("string"), F.lit("")))
    parts = [F.substring(name, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    body = F.coalesce(html, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), F.concat_ws("-", *parts),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )


def archive_index(records: DataFrame, volumes: int) -> DataFrame:
    """Where each record of ``records (page_id, record)`` lies, and its SHA-256.

    Records are dealt to ``volumes`` by a hash of their id and laid out by id, then hash. Returns
    ``volume, offset, length, page_id, digest``. A null record takes no part.
    """
    hashed = records.where(F.col("record").isNotNull()).select(
        F.pmod(F.xxhash64("page_id"), F.lit(volumes)).cast("int").alias("volume"),
        F.octet_length("record").cast("long").alias("length"),
        "page_id",
        F.sha2("record", 256).alias("digest"),
    )
    earlier = Window.partitionBy("volume").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("volume", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"), "length", "page_id", "digest")


def leaf_range(height: int) -> Column:
    """The leaf that a record belongs to by its id, in a tree with its root at ``height``."""
    return F.pmod(F.xxhash64(F.lit("range"), "page_id"), F.lit(1 << (FAN_BITS * height))).alias("range")


def hash_tree(index: DataFrame, height: int) -> DataFrame:
    """All nodes ``level, volume, range, digest`` above the records of an index, root at ``height``."""
    child = F.struct("page_id", "length", "digest")
    level = index.groupBy("volume", leaf_range(height)).agg(F.collect_list(child).alias("below"))
    text = F.transform(F.sort_array("below"), lambda c: F.concat_ws(":", c["page_id"], c["length"], c["digest"]))
    nodes = level = level.select(F.lit(0).alias("level"), "volume", "range", F.sha2(F.array_join(text, ";"), 256).alias("digest"))
    text = F.transform(F.sort_array("below"), lambda c: F.concat_ws(":", c["range"], c["digest"]))
    for height_now in range(1, height + 1):
        level = level.groupBy("volume", F.shiftright("range", FAN_BITS).alias("up")).agg(
            F.collect_list(F.struct("range", "digest")).alias("below")
        )
        level = level.select(
            F.lit(height_now).alias("level"), "volume", F.col("up").alias("range"), F.sha2(F.array_join(text, ";"), 256).alias("digest")
        )
        nodes = nodes.union(level)
    return nodes


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digest differs between two sides or exists on one only."""
    right = right.select(*keys, F.col("digest").alias("found"))
    return left.select(*keys, F.col("digest").alias("expected")).join(right, keys, "full").where(
        ~F.col("expected").eqNullSafe(F.col("found"))
    )


def _unmatched(side: DataFrame, other: DataFrame) -> DataFrame:
    """Records of one side without an equal one on the other, numbered per page; repeated records count each."""
    same = ["volume", "page", "digest", "copy"]
    left = side.join(other.select(*same), same, "left_anti")
    return left.withColumn("copy", F.row_number().over(Window.partitionBy("volume", "page").orderBy("offset")))


def audit_replicas(original: DataFrame, replica: DataFrame, scratch: Scratch) -> DataFrame:
    """Records of ``replica`` that differ from ``original``, both indexes as ``archive_index`` returns them.

    Returns ``volume, offset, length, page_id, status, expected, found``, where ``status`` is ``altered``,
    ``missing`` or ``added``. The place is that in ``original``, or in ``replica`` for added records. Replicas with
    equal records, and two empty ones, give no rows. The comparison starts at the roots and reads only nodes and
    records below a branch that differs.
    """
    sides = [scratch.save(original, "original"), scratch.save(replica, "replica")]
    largest = max(side.groupBy("volume").count().agg(F.max("count")).first()[0] or 0 for side in sides)
    height = 0
    while largest >> (LEAF_BITS + FAN_BITS * height):
        height += 1
    trees = [scratch.save(hash_tree(side, height), f"tree-{i}") for i, side in enumerate(sides)]
    suspects = None
    for level in range(height, -1, -1):
        nodes = [tree.where(F.col("level") == level) for tree in trees]
        if suspects is not None:
            above = suspects.select("volume", F.col("range").alias("up"))
            nodes = [n.withColumn("up", F.shiftright("range", FAN_BITS)).join(above, ["volume", "up"], "left_semi") for n in nodes]
        suspects = scratch.save(_differing(*nodes, ["volume", "range"]).select("volume", "range"), f"suspects-{level}")
    # Null ids are wrapped, so that they compare as equal.
    copy = F.row_number().over(Window.partitionBy("volume", "page", "digest").orderBy("offset"))
    below = [
        side.select("*", leaf_range(height)).join(suspects, ["volume", "range"], "left_semi")
        .select("volume", F.struct("page_id").alias("page"), "offset", "length", "digest").withColumn("copy", copy)
        for side in sides
    ]
    lost, new = _unmatched(*below), _unmatched(*reversed(below))
    place = F.struct("offset", "length")
    lost = lost.select("volume", "page", "copy", place.alias("place"), F.col("digest").alias("expected"))
    new = new.select("volume", "page", "copy", place.alias("new_place"), F.col("digest").alias("found"))
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("altered")
    damaged = lost.join(new, ["volume", "page", "copy"], "full").withColumn("at", F.coalesce("place", "new_place"))
    return damaged.select("volume", "at.offset", "at.length", "page.page_id", status.alias("status"), "expected", "found")
