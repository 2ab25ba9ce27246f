"""Tables and outbox rows that jobs write besides the frames they return."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedpulse.operators.quality import log_quality
from feedpulse.plans import alerts, loads, reports
from feedpulse.sources.readers import SchemaMismatchError, read_feed, read_messages
from feedpulse.sources.schemas import DIMENSION_SCHEMA
from feedpulse.sources.sinks import read_outbox, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_kpi_report_writes_one_summary_for_latest_day(spark, sample_dir):
    outbox = tempfile.mkdtemp(prefix="outbox-") + "/outbox"
    report = reports.daily_kpi_report(spark, sample_dir, outbox_path=outbox)
    latest = report.agg(F.max("date")).first()[0]
    texts = read_outbox(spark, outbox, "kpi_report").collect()
    assert len(texts) == 1
    assert latest.strftime("%d.%m.%Y") in texts[0].text
    reports.daily_kpi_report(spark, sample_dir, outbox_path=outbox)
    assert read_outbox(spark, outbox, "kpi_report").count() == 1


def test_alert_job_writes_texts_only_for_alerts(spark, sample_dir):
    outbox = tempfile.mkdtemp(prefix="outbox-") + "/outbox"
    flags = alerts.anomaly_alert_job(spark, sample_dir, outbox_path=outbox)
    alerting = {r.metric for r in flags.collect() if r.is_alert}
    texts = read_outbox(spark, outbox, "anomaly_alert").collect() if alerting else []
    assert {t.item for t in texts} == alerting
    digest = alerts.alert_digest_all_metrics(spark, sample_dir, outbox_path=outbox)
    assert digest.count() == 6
    assert read_outbox(spark, outbox, "alert_digest").count() == 6


def test_daily_load_replaces_only_its_date(spark, sample_dir):
    table = tempfile.mkdtemp(prefix="dims-") + "/dims"
    first = _rows(loads.daily_dimension_load(spark, sample_dir, "2024-07-14", table_path=table))
    loads.daily_dimension_load(spark, sample_dir, "2024-07-15", table_path=table)
    again = _rows(loads.daily_dimension_load(spark, sample_dir, "2024-07-14", table_path=table))
    assert first == again
    whole = read_table(spark, table, DIMENSION_SCHEMA)
    dates = {r.event_date.isoformat() for r in whole.select("event_date").distinct().collect()}
    assert dates == {"2024-07-14", "2024-07-15"}
    assert whole.count() == len(first) + loads.daily_dimension_load(
        spark, sample_dir, "2024-07-15", table_path=table
    ).count()


def test_backfill_rerun_is_unchanged_and_matches_single_days(spark, sample_dir):
    table = tempfile.mkdtemp(prefix="dims-") + "/dims"
    a = _rows(loads.dimension_load_backfill(spark, sample_dir, table_path=table))
    b = _rows(loads.dimension_load_backfill(spark, sample_dir, table_path=table))
    assert a == b
    day = _rows(loads.daily_dimension_load(spark, sample_dir, "2024-07-20", table_path=tempfile.mkdtemp() + "/d"))
    assert day == [r for r in a if r[0].isoformat() == "2024-07-20"]


def test_log_ingest_keeps_every_row(spark, sample_dir):
    target = tempfile.mkdtemp(prefix="landed-")
    counts = {(r.log, r.event_date): r.rows for r in loads.log_ingest(spark, sample_dir, target).collect()}
    loads.log_ingest(spark, sample_dir, target)
    landed = spark.read.parquet(os.path.join(target, "feed_actions")).drop("event_date")
    source = read_feed(spark, sample_dir)
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0
    msgs = spark.read.parquet(os.path.join(target, "message_actions")).drop("event_date")
    assert msgs.count() == read_messages(spark, sample_dir).count()
    assert sum(v for (log, _), v in counts.items() if log == "feed") == source.count()


def test_readers_reject_changed_files(spark):
    folder = tempfile.mkdtemp(prefix="badlog-")
    # A made-up feed export whose user_id arrives as text instead of a number.
    table = pa.table({"user_id": ["1"], "post_id": [1], "action": ["view"], "time": pa.array([0], pa.timestamp("us")),
                      "os": ["iOS"], "gender": pa.array([1], pa.int32()), "age": pa.array([20], pa.int32()),
                      "source": ["ads"], "exp_group": pa.array([1], pa.int32())})
    pq.write_table(table, os.path.join(folder, "feed_actions.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_feed(spark, folder)


def test_one_deviating_file_in_a_folder_is_refused(spark, sample_dir):
    folder = tempfile.mkdtemp(prefix="mixedlog-")
    log = f"{folder}/feed_actions.parquet"
    feed = read_feed(spark, sample_dir)
    feed.limit(50).repartition(2).write.parquet(log)
    assert read_feed(spark, folder).count() == 50
    feed.drop("source").limit(50).write.mode("append").parquet(log)
    target = f"{folder}/landed"
    with pytest.raises(SchemaMismatchError, match="missing=\\['source'\\]"):
        loads.log_ingest(spark, folder, target)
    assert not os.path.exists(target)


def test_tsv_exports_read_under_declared_schema(spark):
    from feedpulse.sources.readers import read_tsv
    from feedpulse.sources.schemas import MESSAGE_SCHEMA

    folder = tempfile.mkdtemp(prefix="tsv-")
    # A made-up two-row message export in tab-separated form, columns in another order.
    with open(os.path.join(folder, "part.tsv"), "w") as fh:
        fh.write("time\tuser_id\treceiver_id\tos\tgender\tage\n")
        fh.write("2024-07-14 10:00:00\t1\t2\tiOS\t1\t30\n")
        fh.write("2024-07-14 10:05:00.250000\t2\t\tAndroid\t0\t25\n")
    rows = read_tsv(spark, folder, MESSAGE_SCHEMA).orderBy("user_id").collect()
    assert [f.name for f in read_tsv(spark, folder, MESSAGE_SCHEMA).schema.fields] == [f.name for f in MESSAGE_SCHEMA]
    assert rows[0].receiver_id == 2 and rows[1].receiver_id is None
    assert rows[1].time.microsecond == 250000


def test_log_ingest_does_not_sort_the_rows_it_lands(spark, sample_dir):
    plans, bus = spark._jsparkSession.sharedState().statusStore(), spark.sparkContext._jsc.sc().listenerBus()
    bus.waitUntilEmpty()
    last = max((plans.executionsList().apply(i).executionId() for i in range(plans.executionsList().size())), default=-1)
    loads.log_ingest(spark, sample_dir, target_dir=tempfile.mkdtemp(prefix="landed-"))
    bus.waitUntilEmpty()
    found = [plans.executionsList().apply(i) for i in range(plans.executionsList().size())]
    written = [e.physicalPlanDescription() for e in found if e.executionId() > last and "WriteFiles" in e.physicalPlanDescription()]
    assert written and not any("Sort" in plan for plan in written if "feed_actions.parquet" in plan or "message_actions.parquet" in plan)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_quality_counts_hold_no_rows_while_reading(spark, sample_dir):
    plan = log_quality(read_feed(spark, sample_dir), read_messages(spark, sample_dir))._jdf.queryExecution().executedPlan().toString()
    reading = [part for part in plan.split("Exchange") if "FileScan" in part]
    assert len(reading) == 2 and all("Aggregate" not in part.split("FileScan")[0] for part in reading)
