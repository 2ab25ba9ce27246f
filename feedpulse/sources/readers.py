"""Readers for the logs and reference tables.

Every reader applies a declared schema and fails fast when a file's columns or types differ from
it, so a changed upstream export is caught before any job runs on it. Files are Parquet; the
readers return lazy DataFrames, so filters and column selections reach the scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.session import table_path
from feedpulse.sources.schemas import CAMPAIGN_SCHEMA, EXPERIMENT_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA


class SchemaMismatchError(ValueError):
    """A file's columns or types differ from the declared schema."""


def _field_map(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}


def check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    """Raise ``SchemaMismatchError`` unless ``found`` has exactly the declared columns and types."""
    got, want = _field_map(found), _field_map(declared)
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        changed = sorted(k for k in set(want) & set(got) if want[k] != got[k])
        raise SchemaMismatchError(
            f"{path}: columns differ from the declared schema "
            f"(missing={missing}, unexpected={extra}, retyped={changed})"
        )


def file_schemas(files: DataFrame) -> DataFrame:
    """Distinct schemas, as JSON, of the Parquet files behind ``files``, each with one file that has it.

    Tasks read the footers; no column of the data is read.
    """

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs, parquet
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            paths = batch.column(0).to_pylist()
            found = []
            for path in paths:
                store, name = fs.FileSystem.from_uri(path)
                schema = parquet.read_schema(name, filesystem=store)
                found.append(from_arrow_schema(schema, prefer_timestamp_ntz=True).json())
            yield pa.record_batch([pa.array(paths, pa.string()), pa.array(found, pa.string())], ["path", "schema"])

    paths = files.select(F.col("_metadata.file_path").alias("path")).distinct()
    return paths.mapInArrow(footers, "path string, schema string").groupBy("schema").agg(F.min("path").alias("path"))


def _is_file(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return bool(status) and len(status) == 1 and status[0].isFile()


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` under ``schema`` after checking that every file's footer agrees with it."""
    found = spark.read.parquet(path)
    check_schema(found.schema, schema, path)
    if not _is_file(spark, path):
        for row in file_schemas(found).collect():  # one row per distinct schema
            check_schema(T.StructType.fromJson(json.loads(row["schema"])), schema, row["path"])
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "feed_actions"), FEED_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "message_actions"), MESSAGE_SCHEMA)


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "experiments"), EXPERIMENT_SCHEMA)


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "campaigns"), CAMPAIGN_SCHEMA)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated exports with a header row under a declared schema.

    The header must name exactly the declared columns (in any order); values are parsed by the
    schema, not inferred, and a malformed value fails the read instead of becoming null.
    """
    header = spark.read.option("sep", "\t").option("header", True).csv(path).columns
    if sorted(header) != sorted(f.name for f in schema.fields):
        raise SchemaMismatchError(f"{path}: header {header} differs from the declared columns")
    ordered = T.StructType([schema[name] for name in header])
    df = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .schema(ordered)
        .csv(path)
    )
    return df.select(*[f.name for f in schema.fields])


def _stream_path(path: str) -> str:
    # A file stream source needs a directory or a glob; a single file is matched by a one-file glob.
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[: -len(".parquet")] + "[.]parquet"
    return path


def stream_declared(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read Parquet files arriving at ``path`` (a file, folder or glob) as a stream under ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def stream_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_declared(spark, path, FEED_SCHEMA, max_files_per_trigger)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_declared(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)
