"""Exact copies, periodic runs and clusters against brute force on small made-up rows, odd ones included."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from feedpulse.llm import clusters, exact_copies, periodic_runs
from feedpulse.llm.common import Scratch

DOCS = "doc_id long, text string, key string, digest int, row int, work_0 string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def copies(spark):
    draw = random.Random(3)
    texts = ["Same Text", "same text", "SAME TEXT ", "É", "é", None, "", "\U0001f600A", "\U0001f600a", "x" * 100000] + ["İI ß"] * 3
    texts += ["a third of all rows"] * 60 + [draw.choice("abcABC") * draw.randint(1, 3) for _ in range(90)]
    rows = [(i, text, "k", 1, None, "w") for i, text in enumerate(texts)]
    rows += [rows[4], rows[20], (None, "é", None, None, None, None), (None, "alone", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5), rows


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_copy_groups_equal_brute_force(spark, copies, counters):
    docs, rows = copies
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].append(doc_id)
    expected = sorted(
        (str(doc_id), hashlib.sha256(text.encode()).hexdigest(), str(max(ids, key=lambda i: -1 if i is None else i)), len(ids))
        for text, ids in groups.items() for doc_id in ids
    )
    found = exact_copies.copy_groups(docs, Scratch(spark, "t"), counters).collect()
    assert sorted((str(r.doc_id), bytes(r.digest).hex(), str(r.keep_id), r.group_size) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_one_row_of_each_text_stays_with_its_columns(spark, copies):
    docs, rows = copies
    left = exact_copies.drop_exact_copies(docs, Scratch(spark, "t"))
    assert left.columns == docs.columns
    texts = [lowered(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({lowered(r[1]) for r in rows})


def test_misra_gries_keeps_every_frequent_key():
    draw = np.random.default_rng(1)
    for counters in (1, 2, 9):
        keys = np.concatenate((np.repeat(7, 40 * 100 // counters), draw.integers(100, 10**6, 3000)))
        draw.shuffle(keys)
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in np.array_split(keys, 20):
            held = exact_copies.count_frequent(np.append(held[0], part), np.append(held[1], np.ones(len(part), np.int64)), counters)
            assert len(held[0]) <= counters
        frequent = [k for k, n in zip(*np.unique(keys, return_counts=True)) if n * (counters + 1) > len(keys)]
        assert set(frequent) <= set(held[0])


def runs_of(words, least, times):
    found = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least, times * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("least,times", [(6, 4), (1, 4), (10, 5)])
def test_periodic_runs_equal_brute_force(least, times):
    draw = random.Random(least)
    for _ in range(150):
        texts = [None, ""]
        for _ in range(draw.randint(0, 5)):
            words = draw.choices("ab" if draw.random() < 0.5 else "abcde", k=draw.randint(1, 30))
            loop = words[: draw.randint(1, 8)]
            texts.append(" ".join(words + loop * draw.randint(0, 9) + words[: draw.randint(0, 4)]))
        texts += texts[-1:] * 2
        lengths, runs, collapsed = periodic_runs.collapse_texts([t and t.encode() for t in texts], least, times)
        for text, n, mine, left in zip(texts, lengths.to_pylist(), runs.to_pylist(), collapsed.to_pylist()):
            words = (text or "").split()
            expected = runs_of(words, least, times)
            gone = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert n == len(words) and [tuple(r.values()) for r in mine] == expected
            assert left.decode() == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_run_digests_of_odd_rows(spark):
    long = "w " * 50000 + "end"
    rows = [(1, None, 1), (2, "", 1), (3, "a b\u00a0c\u2003d " * 5, 1), (4, "z " + "x y " * 4 + "x", 1), (4, "z " + "x y " * 4 + "x", 1), (5, long, 1), (None, "a a a", 1)]
    found = periodic_runs.run_digests(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    by_id = {r.doc_id: r for r in found.collect()}
    none, digest = hashlib.sha256(b"").hexdigest(), lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert by_id[1][1:] == by_id[2][1:] == (0, None, None, None, None, none, none)
    # Only ASCII white space ends a word.
    assert by_id[3][1:] == (1, 0, 10, 2, 5000, digest("0,10,2\n"), digest("a b\u00a0c\u2003d"))
    assert by_id[4][1:] == (1, 1, 9, 2, 4500, digest("1,9,2\n"), digest("z x y"))
    assert by_id[5][1:] == (1, 0, 50000, 1, 50000000, digest("0,50000,1\n"), digest("w end"))
    assert by_id[None].n_runs == 0 and found.count() == len(rows)
    assert periodic_runs.run_digests(found.select("doc_id", found.runs_sha256.alias("text")).limit(0)).collect() == []


def lloyd(vectors, ids, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def assign():
        out = []
        for v in vectors:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((distances.index(min(distances)), min(distances)))
        return out

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centroids)):
            own = [v for v, (c, _) in zip(vectors, nearest) if c == n]
            if own:
                centroids[n] = [sum(part) // len(own) for part in zip(*own)]
    return assign(), centroids


@pytest.mark.parametrize("many", [300, 5])
def test_clusters_equal_plain_k_means(spark, many):
    draw = np.random.default_rng(many)
    vectors = (draw.normal(size=(6, 8))[draw.integers(0, 6, many)] + 0.3 * draw.normal(size=(many, 8))).round(3)
    vectors[many // 2 :: 3] = vectors[0]
    nan, odd = float("nan"), []
    odd += [(900, None), (901, [nan] * 8), (902, [None] * 8), (903, [1.0]), (904, []), (905, [1e300] * 8), (906, [float("-inf")] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as vector", "2 as apex")
    found, centroids = clusters.cluster_vectors(table.repartition(4), Scratch(spark, "t"), clusters=7, rounds=4, size=8)
    nearest, expected = lloyd([[int(x) for x in np.floor(1024 * v)] for v in vectors], range(many), 7, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == dict(enumerate(nearest))
    assert centroids.tolist() == expected


def test_bounds_never_rule_out_the_nearest_and_spare_comparisons():
    draw = np.random.default_rng(5)
    middles = draw.integers(-3000, 3000, (8, 64))
    vectors = middles[draw.integers(0, 8, 4000)] + draw.integers(-99, 99, (4000, 64))
    simplex = clusters.Simplex(np.concatenate((vectors[:16], vectors[:2])))
    nearest, distance, compared = clusters.nearest_centroids(vectors, simplex.apex(vectors), middles, simplex.apex(middles))
    exact = clusters.squares(vectors, middles)
    assert (nearest == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < 2 * len(vectors)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_copies.copy_groups(none, Scratch(spark, "t")).collect() == []
    assert exact_copies.drop_exact_copies(none, Scratch(spark, "t")).collect() == []
    assert periodic_runs.collapse_runs(none).collect() == []
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert clusters.cluster_vectors(vectors, Scratch(spark, "t"))[0].collect() == []
