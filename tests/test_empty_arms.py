"""Experiments whose arms have no units still get their rows."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import experiments
from feedpulse.sources.readers import read_experiments


@pytest.fixture(scope="module")
def quiet_dir(spark, sample_dir, tmp_path_factory):
    """The sample log with experiment 1 run before the log begins."""
    folder = tmp_path_factory.mktemp("quiet")
    shutil.copy(f"{sample_dir}/feed_actions.parquet", folder)
    day = F.lit(dt.date(2020, 1, 1))
    rows = read_experiments(spark, sample_dir).limit(1).withColumns({"experiment_id": F.lit(1).cast("long"), "start_date": day, "end_date": day})
    rows.write.parquet(f"{folder}/experiments.parquet")
    return str(folder)


@pytest.mark.parametrize("test", ["welch_ttest", "student_ttest", "levene_test", "mann_whitney", "prob_superiority", "smoothed_ctr_ttest"])
def test_each_test_returns_a_row_of_zero_counts(spark, quiet_dir, test):
    row, = getattr(experiments, test)(spark, quiet_dir, 1).collect()
    assert (row.experiment_id, row.n_test, row.n_control) == (1, 0, 0)
    assert row[-1] is None


def test_histogram_lists_all_bins_of_both_arms(spark, quiet_dir):
    rows = experiments.ctr_histogram(spark, quiet_dir, 1, bins=4).collect()
    assert len(rows) == 8 and {r.users for r in rows} == {0}


def test_bootstrap_and_subsamples_return_their_row(spark, quiet_dir):
    row, = experiments.poisson_bootstrap(spark, quiet_dir, 1).collect()
    assert tuple(row) == (1, 0, None, None, None, None, None)
    row, = experiments.aa_test(spark, quiet_dir, 1, replicates=50).collect()
    assert tuple(row) == (1, 50, 0, 0.0, None)


def test_combined_reports_list_every_metric_and_test(spark, quiet_dir):
    rows = {(r.experiment_id, r.metric): tuple(r)[2:] for r in experiments.linearization_report(spark, quiet_dir, [1]).collect()}
    assert rows == {(1, metric): (0, 0, None, None, None) for metric in ("ctr", "linearized_likes")}
    rows = {(r.metric, r.test): tuple(r)[2:] for r in experiments.bucket_ctr_tests(spark, quiet_dir, 1).collect()}
    assert rows == {(metric, test): (0, 0, None, None) for metric in ("bucket_ctr", "ctr9") for test in ("welch", "mann_whitney")}
    rows = experiments.ab_test_report(spark, quiet_dir, 1).collect()
    assert len({(r.metric, r.test) for r in rows}) == len(rows) == 12
    assert {tuple(r)[2:] for r in rows} == {(0, 0, None, None, "none")}
    rows = {tuple(r) for r in experiments.experiment_scorecard(spark, quiet_dir).collect()}
    assert rows == {
        (1, metric, test, "welch" if test == "t_test" else None, None, None, False, "none")
        for metric in ("ctr", "linearized_likes") for test in ("levene", "t_test", "mann_whitney")
    }
