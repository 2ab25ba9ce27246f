"""Experiment effects by segment and on the rest of the app, against plain computations on the whole log."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

from feedpulse.operators import hypothesis
from feedpulse.plans import experiments
from tests.test_adjustment import close, folder, tables  # the fixture of a log with two odd experiments

BANDS = [(18, "under 18"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (999, "55+")]


def summary(values):
    values = np.array(values, float)
    return len(values), values.mean() if len(values) else None, values.std(ddof=1) if len(values) > 1 else None


def p_values(spark, cells):
    """Welch p-value of each key's two samples, in one job."""
    rows = [(str(k), n_t, n_c, m_t, m_c, s_t and s_t**2, s_c and s_c**2) for k, ((n_t, m_t, s_t), (n_c, m_c, s_c)) in cells.items()]
    rows = [tuple(float(v) if isinstance(v, np.floating) else v for v in row) for row in rows]
    moments = spark.createDataFrame(rows, "key string, n_t long, n_c long, m_t double, m_c double, v_t double, v_c double")
    return {r.key: r.p_value for r in hypothesis.welch_from(moments, ["key"]).collect()}


def arms_of(log, test):
    during = log[(log.day >= test["start_date"]) & (log.day <= test["end_date"])]
    return [during[during.exp_group == test[arm]] for arm in ("test_group", "control_group")]


def full_log(folder, name="feed_actions"):
    log = duckdb.sql(f"SELECT *, CAST(time AS DATE) AS day FROM '{folder}/{name}.parquet'").df()
    log["day"] = log["day"].dt.date
    return log


def test_effect_by_segment_equals_a_plain_computation(spark, folder):
    log, cells = full_log(folder), {}
    log["likes"], log["views"] = log.action == "like", log.action == "view"
    for test in tables(folder)[1]:
        for side, rows in enumerate(arms_of(log, test)):
            totals = rows.groupby("user_id")[["likes", "views"]].sum()
            ctr = (totals.likes / totals.views)[totals.views > 0]
            for name in ("os", "gender", "age", "source"):
                first = rows[rows[name].notna()].sort_values(["time", name]).groupby("user_id")[name].first()
                for user, value in first.items():
                    if user in ctr.index:
                        band = next(b for top, b in BANDS if value < top) if name == "age" else value if name != "gender" else str(int(value))
                        key = (test["experiment_id"], "age_band" if name == "age" else name, band)
                        cells.setdefault(key, ([], []))[side].append(ctr[user])
    cells = {key: tuple(map(summary, pair)) for key, pair in cells.items()}
    expected = p_values(spark, cells)
    tested = pd.Series([key[0] for key in cells if expected[str(key)] is not None]).value_counts()
    found = experiments.experiment_effect_by_segment(spark, folder).collect()
    assert {tuple(r[:3]) for r in found} == set(cells) and len(found) == len(cells)
    for row in found:
        (n_t, m_t, s_t), (n_c, m_c, s_c) = cells[tuple(row[:3])]
        p = expected[str(tuple(row[:3]))]
        adjusted = None if p is None else min(1.0, p * tested[row.experiment_id])
        assert all(map(close, row[3:], [n_t, n_c, m_t, m_c, s_t, s_c, p, adjusted])), row


def test_guardrails_equal_a_plain_computation(spark, folder):
    log, messages, cells, known = full_log(folder), full_log(folder, "message_actions"), {}, {}
    for test in tables(folder)[1]:
        end = test["end_date"]
        week = end + dt.timedelta(days=7)
        back = set(log.user_id[(log.day > end) & (log.day <= week)])
        sent = messages.user_id[(messages.day >= test["start_date"]) & (messages.day <= end)].value_counts()
        samples = []
        for rows in arms_of(log, test):
            users = rows.groupby("user_id").agg(
                views=("action", lambda a: (a == "view").sum()), likes=("action", lambda a: (a == "like").sum()), active_days=("day", "nunique")
            )
            users["messages_sent"] = sent.reindex(users.index).fillna(0)
            users["returned"] = users.index.isin(back)
            samples.append(users)
        for metric in ("views", "likes", "active_days", "messages_sent", "returned"):
            key = test["experiment_id"], metric
            cells[key] = tuple(summary(users[metric]) for users in samples)
            known[key] = metric != "returned" or log.day.max() >= week
    expected = p_values(spark, cells)
    found = experiments.experiment_guardrails(spark, folder).collect()
    assert {tuple(r[:2]) for r in found} == set(cells) and len(found) == len(cells)
    for row in found:
        key = tuple(row[:2])
        (n_t, m_t, _), (n_c, m_c, _) = cells[key]
        lift = m_t / m_c - 1 if m_t is not None and m_c else None
        rest = [m_t, m_c, lift, expected[str(key)]] if known[key] else [None] * 4
        assert all(map(close, row[2:], [n_t, n_c, *rest])), row
