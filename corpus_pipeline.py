"""Prepare a text corpus for training: filter, deduplicate, mix and tokenise ``documents``.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes each result and reads it
back for the next stage, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.byte_pairs import decode_ids, encode_texts, load_ranks, ranks_path
from feedpulse.llm.common import Scratch, read_table
from feedpulse.llm.line_runs import drop_repeated_lines
from feedpulse.llm.mixing import mixed_documents
from feedpulse.llm.simhash import drop_near_duplicates
from feedpulse.llm.toxicity import fit_toxicity, score_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic, by a model trained on ``labels``."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines, and documents that consist of nothing else."""
    return drop_repeated_lines(docs, Scratch(spark, "line-runs"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, Scratch(spark, "simhash"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mixed_documents(docs, Scratch(spark, "mixing"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text; the decoded text stands beside its ids.

    The ids are written before they are decoded, so that a task never holds the memory of both steps.
    """
    ranks, scratch = load_ranks(ranks_path()), Scratch(spark, "byte-pairs")
    encoded = scratch.save(encode_texts(docs, ranks), "ids")
    decoded = scratch.save(decode_ids(encoded, ranks), "texts")
    scratch.drop("ids")
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("byte pair encoding", byte_pair_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` through all stages and return the encoded corpus."""
    docs, scratch = read_table(spark, data_dir, "documents"), Scratch(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
