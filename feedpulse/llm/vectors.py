"""What the vector searches share: usable vectors, bounded copies, and the best rows per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, embedding`` where the vector is not null, not zero and wholly finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def query_rows(table: DataFrame, every: int = 50) -> DataFrame:
    """The standing query set: rows whose ``vec_id`` is divisible by ``every``."""
    return table.where(F.col("vec_id") % every == 0)


def first_copies(table: DataFrame, value: str, k: int) -> DataFrame:
    """Drop copies of a value that no search for ``k`` neighbours can return.

    Ties go to the smaller id, so of equal values only the ``k + 1`` smallest ids can be among the
    ``k`` nearest of any other row. A value that a third of all rows share comes down to that many.
    """
    copy = F.row_number().over(Window.partitionBy(value).orderBy("vec_id"))
    return table.withColumn("_copy", copy).where(F.col("_copy") <= k + 1).drop("_copy")


def best_rows(found: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows of each ``query_id`` in the given order, with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
