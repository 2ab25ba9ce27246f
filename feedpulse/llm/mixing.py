"""Mix text sources to target weights by words, with exact budgets per source.

Every document gets a hash-random key. Within a source, documents are taken in key order until
the source's budget of words is used up; a budget beyond the source's own size starts further
passes over it. Where the cut falls is found with a distributed prefix sum: word totals per key
range, a running sum over the ranges, and a sort of the one range that holds the cut. What
remains is one small row per source, which every document compares with its own key, so texts
are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.common import WORD, Scratch, read_table

#: Key ranges per source: each holds about 1/4096 of a source, however large it is.
RANGE_BITS = 12
KEY_BITS = 63

CORPUS_MIX_SQL = r"""
WITH sized AS (
    SELECT source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size) AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), capped AS (
    SELECT *, 3 * source_size AS cap,
           (sum(source_size) OVER () - coalesce(sum(3 * source_size) OVER earlier, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM sources
    WINDOW earlier AS (ORDER BY 3 * source_size / weight, source NULLS LAST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, source_size, least(cap, weight * max(level) OVER ()) AS target FROM capped
"""


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_key(seed: int) -> Column:
    """Hash-random, non-negative, and the same on every run: documents are shuffled by it."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Split the total size of ``sources (source, source_size)`` by weight, none above its cap.

    Sources in code-point order, null last, take ``weights`` in turn. A target stops at
    ``max_epochs`` times its source; the excess goes to the others by weight, so all targets
    below their cap stand at one common level per unit of weight. In order of cap per weight,
    that level is the largest value of (total - caps so far) / (weights still open).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    return (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", max_epochs * F.col("source_size"))
        .withColumn("level", rest / open_weight)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def mixing_plan(
    docs: DataFrame, scratch: Scratch, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """One row per source: how often it is taken whole, and where its last pass is cut.

    Columns ``source, source_size, target, epochs, cut_key, cut_words``. In the last pass,
    documents with a key below ``cut_key`` are taken whole, the one with that key gives its
    first ``cut_words`` words, and none is taken where ``cut_key`` is null.
    """
    keyed = scratch.save(
        docs.select("source", mixing_key(seed).alias("key"), word_count(F.col("text")).alias("size")).withColumn(
            "key_range", F.shiftright("key", KEY_BITS - RANGE_BITS)
        ),
        "mixing-keys",
    )
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = scratch.save(
        source_targets(sources, weights, max_epochs)
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0))
        .withColumn("rest", F.col("words") - F.col("epochs") * F.col("source_size"))
        .drop("words"),
        "mixing-budgets",
    )
    in_order = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def same_source(left: DataFrame, right: DataFrame) -> Column:
        return left["source"].eqNullSafe(right["source"])

    ranges = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("size"))
    ranges = ranges.withColumn("up_to", F.sum("size").over(in_order.orderBy("key_range")))
    cut_ranges = (
        ranges.join(budgets, same_source(ranges, budgets))
        .where((F.col("up_to") - F.col("size") < F.col("rest")) & (F.col("rest") <= F.col("up_to")))
        .select(ranges["source"], "key_range", (F.col("rest") - F.col("up_to") + F.col("size")).alias("rest"))
    )
    cut_ranges = scratch.save(cut_ranges, "mixing-ranges")
    inside = (
        keyed.join(cut_ranges, same_source(keyed, cut_ranges) & (keyed["key_range"] == cut_ranges["key_range"]))
        .select(keyed["source"], "key", "size", "rest")
        .groupBy("source", "key", "rest")
        .agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
        .withColumn("up_to", F.sum("size").over(in_order.orderBy("key")))
    )
    cuts = inside.where((F.col("up_to") - F.col("size") < F.col("rest")) & (F.col("rest") <= F.col("up_to"))).select(
        "source",
        F.col("key").alias("cut_key"),
        F.expr("(rest - up_to + size) div copies").alias("cut_words"),
    )
    plan = budgets.join(cuts, same_source(budgets, cuts), "left")
    return scratch.save(
        plan.select(budgets["source"], "source_size", "target", "epochs", "cut_key", "cut_words"), "mixing-plan"
    )


def mix_sources(
    docs: DataFrame, scratch: Scratch, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """What the mix takes of every document of ``docs (doc_id, text, source, ...)``.

    Returns ``doc_id, source, size, source_size, target, taken, epochs, cut_words``: the document is
    taken ``epochs`` times whole and once more up to ``cut_words`` words; ``taken`` is their sum.
    A null text has size 0; null is a source of its own; repeated rows are documents of their
    own and share a cut evenly; other columns are ignored. An empty table gives no rows.
    """
    plan = mixing_plan(docs, scratch, weights, max_epochs, seed).withColumnRenamed("source", "plan_source")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mixing_key(seed).alias("key"))
    part = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words"))
        .otherwise(0)
    )
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("cut_words", part)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("cut_words"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "epochs", "cut_words")
    )


def mixed_documents(
    docs: DataFrame, scratch: Scratch, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, repeated or left out as the mix takes them.

    The document where a source's budget ends appears once more with its opening words only
    (its ``n_chars``, if there is such a column, follows). Documents without words carry no
    weight in a mix and stay once.
    """
    plan = mixing_plan(docs, scratch, weights, max_epochs, seed)
    plan = plan.select(F.struct(*plan.columns).alias("_plan"))
    size, key = word_count(F.col("text")), mixing_key(seed)
    part = F.when(key < F.col("_plan.cut_key"), size).when(
        key == F.col("_plan.cut_key"), F.least(size, F.col("_plan.cut_words"))
    )
    whole = F.col("_plan.epochs") + F.when(size == 0, 1 - F.col("_plan.epochs")).when(part == size, 1).otherwise(0)
    opening = F.array_join(
        F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*({WORD})"), F.lit(0)), 1, F.greatest(part, F.lit(1))), ""
    )
    pieces = F.array_repeat(F.col("text"), whole.cast("int"))
    pieces = F.when((part > 0) & (part < size), F.concat(pieces, F.array(opening))).otherwise(pieces)
    mixed = docs.join(plan, docs["source"].eqNullSafe(F.col("_plan.source"))).withColumn("_piece", F.explode(pieces))
    changed = {"text": F.col("_piece")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("_piece").cast(docs.schema["n_chars"].dataType)
    return mixed.withColumns(changed).select(*docs.columns)


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard mix of ``documents``: weights 1, 2, 3 in turn and at most three passes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), Scratch(spark, "mixing"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs", "cut_words")
