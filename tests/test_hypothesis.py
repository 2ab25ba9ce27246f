"""Two-sample tests on small hand-built samples with known results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedpulse.functions.draws import feistel_permute, poisson_totals
from feedpulse.operators import hypothesis as hy
from feedpulse.operators.hypothesis import _exact_u_upper_tails


def _obs(spark, test, control, key=1):
    rows = [(key, "test", float(v)) for v in test] + [(key, "control", float(v)) for v in control]
    return spark.createDataFrame(rows, "k long, arm string, value double")


@pytest.fixture(scope="module")
def worked(spark):
    return _obs(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])


def test_welch_worked_case(worked):
    r = hy.welch_ttest(worked, ["k"]).first()
    assert r.statistic == pytest.approx(-1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.1075, abs=1e-4)


def test_student_worked_case(worked):
    r = hy.student_ttest(worked, ["k"]).first()
    assert r.statistic == pytest.approx(-1.897367, abs=1e-6)
    assert r.df == 8
    assert r.p_value == pytest.approx(0.0943, abs=1e-4)


def test_levene_worked_case(worked):
    r = hy.levene_test(worked, ["k"]).first()
    assert r.statistic == pytest.approx(2.057143, abs=1e-6)
    assert r.p_value == pytest.approx(0.1894, abs=1e-4)


def test_mann_whitney_worked_case(worked):
    r = hy.mann_whitney(worked, ["k"]).first()
    assert r.statistic == 5
    # 2 and 4 occur in both arms, so the tie-corrected normal approximation applies.
    assert r.p_value == pytest.approx(0.1412, abs=1e-4)


def test_mann_whitney_small_without_ties_is_exact(spark):
    from itertools import combinations

    r = hy.mann_whitney(_obs(spark, [1, 3, 5], [2, 4, 6, 8]), ["k"]).first()
    assert r.statistic == 3
    pooled = range(7)
    us = [sum(1 for a in pick for b in pooled if b not in pick and a > b) for pick in combinations(pooled, 3)]
    expect = min(1.0, 2 * sum(1 for u in us if u >= 12 - 3) / len(us))
    assert r.p_value == pytest.approx(expect)


def test_prob_superiority_worked_case(worked):
    r = hy.prob_superiority(worked, ["k"]).first()
    assert r.share == pytest.approx(0.16)


def test_mann_whitney_normal_with_ties_matches_numpy(spark):
    rng = np.random.default_rng(7)
    test = rng.integers(0, 6, 40).astype(float)
    control = rng.integers(0, 6, 55).astype(float)
    r = hy.mann_whitney(_obs(spark, test, control), ["k"]).first()
    allv = np.concatenate([test, control])
    ranks = _midranks(allv)
    u = ranks[: len(test)].sum() - len(test) * (len(test) + 1) / 2
    n1, n2, n = len(test), len(control), len(allv)
    _, counts = np.unique(allv, return_counts=True)
    var = n1 * n2 / 12 * (n + 1 - (counts**3 - counts).sum() / (n * (n - 1)))
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    assert r.statistic == pytest.approx(u)
    assert r.p_value == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-9)


def _midranks(values):
    order = np.argsort(values, kind="mergesort")
    ranks = np.empty(len(values))
    sorted_vals = values[order]
    i = 0
    while i < len(values):
        j = i
        while j + 1 < len(values) and sorted_vals[j + 1] == sorted_vals[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_u_statistics_sum_to_pair_count(spark):
    rng = np.random.default_rng(3)
    test, control = rng.integers(0, 4, 30), rng.integers(0, 4, 20)
    u_t = hy.mann_whitney(_obs(spark, test, control), ["k"]).first().statistic
    u_c = hy.mann_whitney(_obs(spark, control, test), ["k"]).first().statistic
    assert u_t + u_c == 30 * 20


def test_exact_u_tails_match_enumeration():
    from itertools import combinations

    m, n = 3, 4
    pooled = list(range(m + n))
    counts = {}
    for pick in combinations(pooled, m):
        u = sum(1 for a in pick for b in pooled if b not in pick and a > b)
        counts[u] = counts.get(u, 0) + 1
    total = sum(counts.values())
    tails = {(mm, nn, u): p for mm, nn, u, p in _exact_u_upper_tails(4)}
    for u in range(m * n + 1):
        expect = sum(c for k, c in counts.items() if k >= u) / total
        assert tails[(m, n, u)] == pytest.approx(expect)


def test_empty_arm_gives_nulls(spark):
    obs = _obs(spark, [1.0, 2.0, 3.0], [])
    assert hy.welch_ttest(obs, ["k"]).first().p_value is None
    assert hy.mann_whitney(obs, ["k"]).first().p_value is None
    assert hy.prob_superiority(obs, ["k"]).first().share is None
    assert hy.levene_test(obs, ["k"]).first().statistic is None


def test_zero_variance_gives_null_t(spark):
    obs = _obs(spark, [1.0, 1.0, 1.0], [1.0, 1.0])
    r = hy.welch_ttest(obs, ["k"]).first()
    assert r.statistic is None and r.p_value is None


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(11)
    obs = _obs(spark, rng.normal(0, 1, 300).round(2), rng.normal(0.1, 1, 280).round(2))
    a = hy.mann_whitney(obs, ["k"]).first()
    b = hy.mann_whitney(obs.repartition(7), ["k"]).first()
    assert a == b
    la = hy.levene_test(obs, ["k"]).first()
    lb = hy.levene_test(obs.repartition(5), ["k"]).first()
    assert la.statistic == pytest.approx(lb.statistic)


def test_feistel_is_a_permutation():
    for size in [1, 2, 3, 7, 64, 100, 1000, 4097]:
        idx = np.arange(size)
        out = feistel_permute(idx, np.full(size, size), np.full(size, 12345, dtype=np.uint64))
        assert sorted(out.tolist()) == list(range(size))


@pytest.mark.parametrize("mean", [10, 50, 300])
def test_bootstrap_weights_follow_the_poisson_distribution(mean):
    cells = pd.DataFrame({"experiment_id": 1, "arm": "test", "likes": [1], "views": [1], "m": mean, "key": -5})
    (drawn,) = poisson_totals(iter([cells]), 200_000)
    k = np.arange(mean * 3 + 30)
    exact = np.cumsum(np.exp(k * math.log(mean) - mean - np.array([math.lgamma(i + 1) for i in k])))
    seen = np.searchsorted(np.sort(drawn.likes), k, side="right") / len(drawn)
    assert np.abs(seen - exact).max() < 0.005


def test_p_values_are_null_for_undefined_inputs(spark):
    from feedpulse.functions.distributions import t_two_sided_p

    df = spark.createDataFrame([(None, 3.0), (1.0, None), (0.0, 10.0)], "t double, d double")
    got = [r.p for r in df.select(t_two_sided_p(F.col("t"), F.col("d")).alias("p")).collect()]
    assert got[0] is None and got[1] is None and got[2] == pytest.approx(1.0)


def test_sample_positions_are_uniform_without_replacement():
    import pandas as pd

    from feedpulse.functions.draws import sample_positions

    reps = 4000
    tasks = pd.DataFrame(
        {"experiment_id": 1, "arm": "test", "arm_code": 0, "replicate": np.arange(reps), "n_arm": 10, "sample_size": 3}
    )
    out = pd.concat(list(sample_positions(tasks, seed=5, chunk_rows=999)))
    assert len(out) == reps * 3
    per_rep = out.groupby("replicate")["idx"].nunique()
    assert (per_rep == 3).all()
    freq = out["idx"].value_counts() / reps
    assert np.allclose(freq.sort_index().to_numpy(), 0.3, atol=0.03)
    pairs = out.groupby("replicate")["idx"].apply(lambda s: (0 in set(s)) and (1 in set(s))).mean()
    assert pairs == pytest.approx(3 * 2 / (10 * 9), abs=0.02)
