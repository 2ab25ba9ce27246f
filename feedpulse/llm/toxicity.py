"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, hashed to embedding rows, so that a misspelling never
seen in training still shares most of its rows with the word it stands for. A text is the average of
its words. Embeddings and softmax are trained jointly on a bounded sample of labelled texts. As
everything after the embeddings is linear, a trained model comes down to one number per row; that
table, whose size is fixed, is what the scoring tasks get.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.common import read_table
from feedpulse.session import materialize

ROWS = 1 << 20
GRAMS = (3, 4, 5)
MEMORY_WORDS = 1 << 19


def subword_rows(word: str) -> np.ndarray:
    """Embedding rows of a lower-case word: itself and its n-grams, with its ends marked."""
    marked = f"<{word.strip('.,;:!?()[]\"') or word}>"
    grams = {marked} | {marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)}
    return np.array([crc32(gram.encode("utf-8", "surrogatepass")) % ROWS for gram in sorted(grams)], np.int32)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct embedding rows of a text and their weights, which average its words."""
    words = Counter((text or "").lower().split())
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    rows = [subword_rows(word) for word in words]
    share = np.repeat([n / len(r) for n, r in zip(words.values(), rows)], [len(r) for r in rows])
    found, place = np.unique(np.concatenate(rows), return_inverse=True)
    return found, (np.bincount(place, share) / words.total()).astype(np.float32)


class SoftmaxModel:
    """What scoring needs: a logit per embedding row, and the bias."""

    def __init__(self, logits: np.ndarray, bias: float):
        self.logits, self.bias, self.known = logits, bias, {}

    def score(self, text: str | None) -> float:
        words, known = (text or "").lower().split(), self.known
        if len(known) > MEMORY_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = float(self.logits[subword_rows(word)].mean())
        total = sum(map(known.__getitem__, words)) / len(words) if words else 0.0
        return float(1 / (1 + np.exp(-np.clip(total + self.bias, -500, 500))))


def telling_rows(holding: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Rows whose share of texts differs between the labels by more than chance.

    ``holding`` counts the texts of either label that hold a row, ``texts`` all of them. A likelihood-ratio test, at
    a level that not one of all ``ROWS`` rows should pass by luck.
    """
    texts, ratio = np.maximum(texts, 1)[:, None], np.zeros(ROWS)
    for seen in (holding, texts - holding):
        expected = texts * seen.sum(axis=0) / texts.sum()
        ratio += 2 * np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0).sum(axis=0)
    return np.flatnonzero(ratio > 2 * np.log(ROWS))


def train(
    features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, kept: np.ndarray, size: int = 8, epochs: int = 30, seed: int = 5
) -> SoftmaxModel:
    """Fit embeddings and softmax together with Adam on small batches; classes weigh the same.

    Only the ``kept`` rows, which tell the labels apart, get an embedding; features name them by their place
    there. All others stay at zero, so that a text of unknown words scores like one without words.
    """
    random = np.random.default_rng(seed)
    labels = np.asarray(labels, np.int64)
    table = random.normal(0, 0.1, (len(kept), size))
    softmax, bias = random.normal(0, 0.5, (size, 2)), np.zeros(2)
    weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    params = [table, softmax, bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            if not len(batch):
                continue
            counts = [len(features[i][0]) for i in batch]
            rows = np.concatenate([features[i][0] for i in batch])
            shares = np.concatenate([features[i][1] for i in batch])[:, None] * 100
            texts = np.repeat(np.arange(len(batch)), counts)
            weighted = table[rows] * shares
            hidden = np.stack([np.bincount(texts, weighted[:, k], len(batch)) for k in range(size)], axis=1)
            logits = hidden @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error *= weight[labels[batch]][:, None] / len(batch)
            back = (error @ softmax.T)[texts] * shares
            slopes = np.stack([np.bincount(rows, back[:, k], len(kept)) for k in range(size)], axis=1)
            step += 1
            for p, slope, m, s in zip(params, (slopes, hidden.T @ error, error.sum(axis=0)), means, squares):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    logits = np.zeros(ROWS, np.float32)
    logits[kept] = 100 * table @ (softmax[:, 1] - softmax[:, 0])
    return SoftmaxModel(logits, float(bias[1] - bias[0]))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> SoftmaxModel:
    """Train on at most ``per_label`` texts of each label, chosen by a hash of their ids.

    Takes ``labels (doc_id, toxic)`` outside the held-out fold. Texts become feature arrays of
    bounded length on the executors, which also count how many texts hold each row. Of the sample's features
    only the rows that tell the labels apart reach the trainer.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [text_features(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1)]
                + [batch.column("doc_id").cast(pa.string()), batch.column("toxic").cast(pa.int32())],
                ["rows", "shares", "doc_id", "toxic"],
            )

    columns = "rows binary, shares binary, doc_id string, toxic int"
    features = materialize(sample.mapInArrow(batches, columns), "toxicity")

    def held(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((2, ROWS + 1), np.int64)
        for batch in rows:
            for found, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                count[label, np.frombuffer(found, np.int32)] += 1  # a text holds a row once
                count[label, ROWS] += 1
        label, row = np.nonzero(count)
        yield pa.record_batch([pa.array(a) for a in (label, row, count[label, row])], ["toxic", "row", "texts"])

    counts = features.select("rows", "toxic").mapInArrow(held, "toxic long, row long, texts long")
    found = counts.groupBy("toxic", "row").agg(F.sum("texts").alias("texts")).toArrow()  # two numbers a row at most
    holding = np.zeros((2, ROWS + 1), np.int64)
    holding[np.asarray(found["toxic"]), np.asarray(found["row"])] = np.asarray(found["texts"])
    kept = telling_rows(holding[:, :ROWS], holding[:, ROWS])

    def telling(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(ROWS, -1, np.int32)
        place[kept] = np.arange(len(kept))
        for batch in rows:
            columns = [[], []]
            for found, shares in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                at = place[np.frombuffer(found, np.int32)]
                columns[0].append(at[at >= 0].tobytes())
                columns[1].append(np.frombuffer(shares, np.float32)[at >= 0].tobytes())
            yield pa.record_batch([*(pa.array(c, pa.binary()) for c in columns), *batch.columns[2:]], batch.schema.names)

    table = features.mapInArrow(telling, columns).toArrow()
    order = np.argsort(np.asarray(table["doc_id"].to_pylist(), dtype=object), kind="stable")
    rows, shares = table["rows"].to_pylist(), table["shares"].to_pylist()
    examples = [(np.frombuffer(rows[i], np.int32), np.frombuffer(shares[i], np.float32)) for i in order]
    return train(examples, np.asarray(table["toxic"])[order], kept)


def score_toxicity(docs: DataFrame, model: SoftmaxModel) -> DataFrame:
    """``docs`` with a ``toxicity`` from 0 to 1 for the whole text; every input column stays.

    Texts without words (null, empty, blank) get the model's score for no evidence. An input column
    of the same name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.logits, model.bias))

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = SoftmaxModel(*shared.value)
        for batch in texts:
            yield batch.map(scorer.score, na_action=None).astype("float64")

    return docs.withColumn("toxicity", scores("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text of ``documents`` with a model trained on ``labels`` outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
