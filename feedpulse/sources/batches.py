"""Tables that grow by small batches, and the merging of their files.

A table is a folder with three parts. ``batches`` holds the rows as they came, partitioned by date and batch.
``merged`` holds copies of whole dates in few files. ``versions`` says, per date, which merged copy counts and up
to which batch it goes. Readers take the latest finished version: for each date its merged copy and the batches after
it. A merge writes new copies first and a new version last, so the switch is a single step: until it is taken readers
see the old files, and a merge that stops half-way has changed nothing and is simply done again.

Nothing is ever deleted here, as a reader may still be at it. ``superseded_folders`` names what no new reader opens.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.sources.sinks import ensure_table, overwrite_partitions, read_table

FILE_BYTES = 128 << 20
#: Rows of the feed log that take about as much.
FILE_ROWS = 1 << 23
DATE, BATCH, VERSION = T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.LongType()), T.StructField("version", T.LongType())
STATE_SCHEMA = T.StructType([DATE, VERSION, BATCH])


def _existing(spark: SparkSession, pattern: str) -> list:
    """Status of the files and folders that match a pattern; none of them is opened or listed."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place) or [])


def gather_dates(rows: DataFrame, key: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Bring the rows of each ``event_date`` together, so that a date is written as one file, or as a few if it is large.

    Rows of a date with the same ``key`` stay together.
    """
    counts = rows.groupBy("event_date").count().where(F.col("count") > file_rows).collect()  # one row per large date
    if not counts:
        return rows.repartition("event_date")
    pieces = F.create_map(*[F.lit(v) for row in counts for v in (row.event_date, row["count"] // file_rows + 1)])
    piece = F.pmod(F.xxhash64(key), F.coalesce(F.try_element_at(pieces, F.col("event_date")), F.lit(1)))
    return rows.repartition("event_date", piece)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add ``rows``, with their ``event_date``, as a batch; a batch that is written again replaces itself.

    Batch numbers rise. A batch up to the latest merged one must not be written again with other rows.
    """
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if not _existing(rows.sparkSession, f"{path}/batches"):
        ensure_table(rows.sparkSession, f"{path}/batches", numbered.schema, ["event_date", "batch_id"])
    overwrite_partitions(numbered, f"{path}/batches", ["event_date", "batch_id"])


def batch_dates(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The dates that a batch has rows for."""
    batches = read_table(spark, f"{path}/batches", T.StructType([DATE, BATCH]))
    return batches.where(F.col("batch_id") == batch_id).select("event_date").distinct()


def latest_version(spark: SparkSession, path: str) -> tuple[int, list]:
    """Number of the latest finished version (0 if none) and its rows, one per merged date."""
    found = _existing(spark, f"{path}/versions/*/_SUCCESS")
    number = max((int(status.getPath().getParent().getName()) for status in found), default=0)
    return number, spark.read.schema(STATE_SCHEMA).parquet(f"{path}/versions/{number}").collect() if number else []


def _by_date(state: list, field: str) -> Column:
    """The value that each row's date has in a version, null for other dates; filters on it skip whole folders."""
    if not state:
        return F.lit(None).cast("long")
    return F.try_element_at(F.create_map(*[F.lit(v) for row in state for v in (row.event_date, row[field])]), F.col("event_date"))


def _parts(spark: SparkSession, path: str, schema: T.StructType, state: list) -> list[DataFrame]:
    """Merged copies and later batches, both with ``event_date`` and the last ``batch_id`` they hold."""
    columns = [*[f.name for f in schema.fields], "event_date"]
    upto = _by_date(state, "batch_id")
    batches = read_table(spark, f"{path}/batches", T.StructType([*schema.fields, DATE, BATCH]))
    parts = [batches.where(F.col("batch_id") > F.coalesce(upto, F.lit(-1))).select(*columns, "batch_id", F.col("_metadata").alias("file"))]
    if state:
        merged = read_table(spark, f"{path}/merged", T.StructType([*schema.fields, DATE, VERSION]))
        current = merged.where(F.col("version") == _by_date(state, "version"))
        parts.append(current.select(*columns, upto.alias("batch_id"), F.col("_metadata").alias("file")))
    return parts


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of the table once, with the columns of ``schema`` and ``event_date``."""
    parts = _parts(spark, path, schema, latest_version(spark, path)[1])
    rows = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    return rows.drop("batch_id", "file")


def date_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Per date: ``rows``, and the number, bytes and last batch of the files that a reader opens for it."""
    parts = [
        part.groupBy("event_date", "file.file_path").agg(F.count("*").alias("rows"), F.max("file.file_size").alias("bytes"), F.max("batch_id").alias("batch_id"))
        for part in _parts(spark, path, schema, latest_version(spark, path)[1])
    ]
    files = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    return files.groupBy("event_date").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.max("batch_id").alias("batch_id")
    )


def merge_batches(spark: SparkSession, path: str, schema: T.StructType, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of every date that has more than its size needs; returns how many dates were merged.

    A date gets one file, or one for each ``file_bytes`` of a large one. Dates already in as few files stay as
    they are, so a run without new batches writes nothing. One merge of a table runs at a time.
    """
    number, state = latest_version(spark, path)
    wanted = F.greatest(F.floor(F.col("bytes") / file_bytes), F.lit(1))
    due = date_files(spark, path, schema).select("event_date", "files", "batch_id", wanted.alias("wanted")).where("files > wanted").collect()
    if not due:
        return 0
    pieces = F.try_element_at(F.create_map(*[F.lit(v) for row in due for v in (row.event_date, row.wanted)]), F.col("event_date"))
    rows = read_batches(spark, path, schema).where(F.col("event_date").isin([row.event_date for row in due]))
    # Rows are dealt by their content, so a task that is run again deals them alike.
    piece = F.pmod(F.xxhash64(*[f.name for f in schema.fields]), pieces)
    # Numbered by the clock, so that what a stopped merge has left never gets mixed with another's files.
    version = max(number + 1, time.time_ns() // 1_000_000)
    dealt = rows.withColumns({"version": F.lit(version).cast("long"), "piece": piece}).repartition("event_date", "piece")
    overwrite_partitions(dealt, f"{path}/merged", ["event_date", "version", "piece"])
    after = {row.event_date: (row.version, row.batch_id) for row in state} | {row.event_date: (version, row.batch_id) for row in due}
    spark.createDataFrame([(day, *held) for day, held in after.items()], STATE_SCHEMA).coalesce(1).write.parquet(f"{path}/versions/{version}")
    return len(due)


def superseded_folders(spark: SparkSession, path: str) -> DataFrame:
    """Folders that readers of the latest version do not open, for whoever clears the storage."""
    state = latest_version(spark, path)[1]
    upto, version = _by_date(state, "batch_id"), _by_date(state, "version")
    batches = read_table(spark, f"{path}/batches", T.StructType([DATE, BATCH])).where(F.col("batch_id") <= upto)
    found = batches.select(F.format_string("batches/event_date=%s/batch_id=%d", F.col("event_date").cast("string"), "batch_id").alias("folder"))
    if state:
        merged = read_table(spark, f"{path}/merged", T.StructType([DATE, VERSION])).where(~F.col("version").eqNullSafe(version))
        found = found.union(merged.select(F.format_string("merged/event_date=%s/version=%d", F.col("event_date").cast("string"), "version")))
    return found.distinct()
