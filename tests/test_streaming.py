"""Streaming jobs equal their batch counterparts, also when input arrives in pieces and the job
is stopped and restarted between them."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import anomaly as an
from feedpulse.operators import metrics as m
from feedpulse.plans.loads import dimension_rows
from feedpulse.sources.readers import read_declared
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.streaming import jobs


def _split(src, folder, pieces):
    table = pq.read_table(src)
    os.makedirs(folder)
    step = (table.num_rows + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arriving(data_root):
    """Feed and message files of the smallest sample, split in three arrival pieces each; the
    last piece of each is held back in a side folder until a test moves it in."""
    src = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="feedpulse-stream-")
    out = {}
    for name in ("feed_actions", "message_actions"):
        live = os.path.join(root, name)
        held = os.path.join(root, name + "_held")
        paths = _split(os.path.join(src, f"{name}.parquet"), held, 3)
        os.makedirs(live)
        for p in paths[:2]:
            os.rename(p, os.path.join(live, os.path.basename(p)))
        out[name] = (live, held)
    return root, out, src


def _release(arriving):
    _, out, _ = arriving
    for live, held in out.values():
        for name in os.listdir(held):
            os.rename(os.path.join(held, name), os.path.join(live, name))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_match_batch_after_restart(spark, arriving):
    root, out, src = arriving
    feed_dir, msg_dir = out["feed_actions"][0], out["message_actions"][0]
    kw = dict(feed_path=feed_dir, max_files_per_trigger=1)
    # First run over two pieces, then the third piece arrives and the jobs run again.
    jobs.stream_daily_kpi(spark, root, **kw).collect()
    jobs.stream_daily_load(spark, root, messages_path=msg_dir, **kw).collect()
    jobs.stream_alerts(spark, root, messages_path=msg_dir, **kw).collect()
    jobs.stream_approx_dau(spark, root, **kw).collect()
    _release(arriving)
    kpi = jobs.stream_daily_kpi(spark, root, **kw)
    load = jobs.stream_daily_load(spark, root, messages_path=msg_dir, **kw)
    alerts = jobs.stream_alerts(spark, root, messages_path=msg_dir, **kw)
    buckets = jobs.stream_interval_metrics(spark, root, messages_path=msg_dir, **kw)
    approx = jobs.stream_approx_dau(spark, root, **kw)

    feed = read_declared(spark, os.path.join(src, "feed_actions.parquet"), FEED_SCHEMA)
    msgs = read_declared(spark, os.path.join(src, "message_actions.parquet"), MESSAGE_SCHEMA)

    assert _rows(kpi) == _rows(m.daily_kpis(feed).select("date", "dau", "views", "likes", "ctr"))
    assert _rows(load) == _rows(dimension_rows(feed, msgs))

    # Closed buckets equal the batch buckets; only those within the lateness of the end may lack.
    batch = an.interval_metrics(feed, msgs).drop("hm", "date")
    latest = feed.agg(F.max("time")).first()[0]
    latest = max(latest, msgs.agg(F.max("time")).first()[0])
    closed_before = latest - dt.timedelta(days=4)
    got = _rows(buckets)
    want = _rows(batch.where(F.col("ts") + F.expr("INTERVAL 15 MINUTES") <= F.lit(closed_before)))
    got_closed = [r for r in got if r[0] + dt.timedelta(minutes=15) <= closed_before]
    assert got_closed == want
    assert len(got) >= len(want)

    # Alerts are exactly the alerting rows of the batch history for the emitted buckets.
    emitted = {r[0] for r in got}
    hist = an.score_history(an.to_long(an.interval_metrics(feed, msgs))).where("is_alert")
    want_alerts = sorted(tuple(r) for r in hist.select("metric", "ts", "value", "low", "up").collect() if r.ts in emitted)
    assert _rows(alerts) == want_alerts

    exact = {r.date: r.dau for r in m.daily_kpis(feed).collect()}
    for r in approx.collect():
        assert abs(r.dau_approx - exact[r.date]) <= max(0.05 * exact[r.date], 0 if exact[r.date] < 100 else 0)


def test_rerun_changes_nothing(spark, arriving):
    root, out, _ = arriving
    feed_dir = out["feed_actions"][0]
    a = _rows(jobs.stream_daily_kpi(spark, root, feed_path=feed_dir))
    b = _rows(jobs.stream_daily_kpi(spark, root, feed_path=feed_dir))
    assert a == b
