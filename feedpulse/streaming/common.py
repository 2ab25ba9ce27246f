"""Shared pieces of the streaming jobs: event-time columns, job folders and query running."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedpulse.session import dataset_tag, warehouse_root


def utc_instant(t: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` ``t`` read as UTC, as a zoned timestamp.

    Watermarks need a zoned timestamp; building it from the wall-clock fields with an explicit
    zone keeps bucket boundaries on the wall clock whatever the session time zone is.
    """
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.date_part(F.lit("SECOND"), t), F.lit("UTC")
    )


def stream_paths(
    spark: SparkSession, job: str, *inputs: str, settings: Sequence[str] = ()
) -> tuple[str, str]:
    """``(checkpoint_dir, output_dir)`` of a streaming job for the given inputs and settings.

    Both live in one job folder under the warehouse, keyed by the inputs: a job resumes where it
    stopped for the same sources, never mixes outputs of different sources, and its progress log
    cannot drift apart from the tables it describes.
    """
    root = f"{warehouse_root(spark)}/feedpulse/{job}/{dataset_tag(*inputs, settings=settings)}"
    return f"{root}/_checkpoint", root


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now (in as many micro-batches as needed), then stop.

    Scheduling the job (every few minutes, or continuously with a processing-time trigger) is
    the caller's choice; state and progress carry over through the checkpoint.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()


def batch_writer(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch handler so an empty batch does nothing."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        fn(batch, batch_id)

    return handle
