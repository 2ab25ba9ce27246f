"""Band and alert logic on a short hand-built series."""

import datetime as dt

import pytest

from feedpulse.operators import anomaly as an


@pytest.fixture(scope="module")
def series(spark):
    start = dt.datetime(2024, 7, 22)
    rows = [("views", start + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate([10, 12, 11, 13, 50])]
    return spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")


def test_last_row_band_uses_rows_before_it(series):
    last = an.iqr_bands(series, a=4, n=4).orderBy("ts").collect()[-1]
    assert (last.q25, last.q75, last.low, last.up) == pytest.approx((11.5, 12.5, 7.5, 16.5))


def test_inner_rows_include_themselves_for_even_window(series):
    rows = an.iqr_bands(series, a=4, n=4).orderBy("ts").collect()
    # Row 3 sees values of rows 0..3 (10, 12, 11, 13).
    assert (rows[3].q25, rows[3].q75) == pytest.approx((10.75, 12.25))
    assert rows[0].q25 == 10.0


def test_odd_window_reaches_one_row_ahead(series):
    rows = an.iqr_bands(series, a=4, n=5).orderBy("ts").collect()
    # Row 2 sees rows 0..3; the last row still sees only the rows before it.
    assert (rows[2].q25, rows[2].q75) == pytest.approx((10.75, 12.25))
    assert (rows[4].q25, rows[4].q75) == pytest.approx((11.5, 12.5))


def test_latest_bucket_alerts_with_deviation(series):
    r = an.detect_anomalies(series, a=4, window=3).first()
    assert r.is_alert is True
    assert r.deviation == pytest.approx(2.846154, abs=1e-6)
    assert r.previous_value == 13.0


def test_missing_value_never_alerts(spark):
    start = dt.datetime(2024, 7, 22)
    rows = [("ctr", start + dt.timedelta(minutes=15 * i), v) for i, v in enumerate([0.1, 0.2, None, None])]
    df = spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")
    r = an.detect_anomalies(df).first()
    assert r.is_alert is False and r.deviation is None
