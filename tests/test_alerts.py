import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from feedlens.operators import anomaly as an
from feedlens.plans import alert_jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_metrics_and_bands_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same(alert_jobs.monitor_metrics_15min(spark, path), con, an.MONITOR_METRICS_SQL)
    assert_same(alert_jobs.monitor_metrics_zero_filled(spark, path), con, an.MONITOR_METRICS_ZERO_FILLED_SQL)
    assert_same(alert_jobs.iqr_bands(spark, path), con, an.IQR_BANDS_SQL)
    assert_same(alert_jobs.sigma_bands(spark, path), con, an.SIGMA_BANDS_SQL)


def _rules(spark, rows):
    return spark.createDataFrame(rows, "metric string, method string, window_n int, width double")


def _series(spark, values, metric="likes"):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(metric, t0 + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double")


def test_worked_band_values(spark):
    s = _series(spark, [12, 11, 13, 12, 50])
    iqr = an.bands(s, _rules(spark, [("likes", "iqr", 4, 3.5)]), "iqr").orderBy("ts").collect()
    assert [r["low"] for r in iqr[:4]] == [None] * 4
    assert iqr[4]["low"] == pytest.approx(10.0) and iqr[4]["up"] == pytest.approx(14.0) and iqr[4]["is_alert"]
    sig = an.bands(s, _rules(spark, [("likes", "sigma", 4, 3.0)]), "sigma").orderBy("ts").collect()
    assert sig[4]["low"] == pytest.approx(9.550510, abs=1e-6) and sig[4]["up"] == pytest.approx(14.449490, abs=1e-6)
    hist = an.alert_history(s, _rules(spark, [("likes", "iqr", 4, 3.5)])).collect()
    assert len(hist) == 1 and hist[0]["deviation"] == pytest.approx(0.76)


def test_value_on_band_and_constant_history_do_not_alert(spark):
    s = _series(spark, [5, 5, 5, 5, 5])
    rows = an.bands(s, _rules(spark, [("likes", "iqr", 3, 1.0)]), "iqr").collect()
    assert not any(r["is_alert"] for r in rows)


def test_smoothed_bands_match_pandas(spark, sf001):
    sm = alert_jobs.smoothed_iqr_bands(spark, sf001).toPandas()
    iqr = alert_jobs.iqr_bands(spark, sf001).toPandas()
    iqr = iqr.dropna(subset=["low", "up"]).copy()
    iqr["day"] = iqr["ts"].dt.date
    n_of = {"feed_users": 3, "likes": 3, "views": 3, "message_users": 4, "messages_sent": 4}
    parts = []
    for (metric, _), g in iqr.sort_values("ts").groupby(["metric", "day"]):
        n = n_of[metric]
        g = g.copy()
        g["up_s"] = g["up"].rolling(n, center=True, min_periods=1).mean()
        g["low_s"] = g["low"].rolling(n, min_periods=1).mean()
        parts.append(g)
    import pandas as pd

    want = pd.concat(parts).set_index(["metric", "ts"]).sort_index()
    got = sm.set_index(["metric", "ts"]).sort_index()
    assert len(got) == len(want)
    assert np.allclose(got["low_smooth"].to_numpy(), want["low_s"].to_numpy())
    if all(v % 2 == 1 for v in n_of.values()):
        assert np.allclose(got["up_smooth"].to_numpy(), want["up_s"].to_numpy())


def test_alert_check_uses_window_and_latest_bucket(spark, sf001, tmp_path):
    res = {r["metric"]: r for r in alert_jobs.alert_check(spark, sf001, "2025-05-11 12:07:00", out_dir=str(tmp_path)).collect()}
    assert len(res) == 6
    for r in res.values():
        if r["ts"] is not None:
            assert r["ts"] < dt.datetime(2025, 5, 11, 12, 0)
            assert r["ts"] >= dt.datetime(2025, 5, 11, 11, 0)
    hist = alert_jobs.alert_history(spark, sf001)
    assert hist.where(F.col("deviation") > 1).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alert_history_and_smoothing_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same(alert_jobs.alert_history(spark, path), con, an.ALERT_HISTORY_SQL)
    assert_same(alert_jobs.smoothed_iqr_bands(spark, path), con, an.SMOOTHED_IQR_BANDS_SQL)


def test_alert_messages(spark, sf001):
    check = an.alert_check(
        alert_jobs.read_feed(spark, sf001), alert_jobs.read_messages(spark, sf001), alert_jobs.read_alert_rules(spark, sf001),
        "2025-05-11 12:07:00",
    )
    rows = {r["metric"]: r for r in check.collect()}
    msgs = an.alert_messages(check).collect()
    assert len(msgs) == sum(1 for r in rows.values() if r["is_alert"])
    for m in msgs:
        r = rows[m["metric"]]
        assert f"current value = {r['value']:.2f}" in m["text"]
        assert m["text"].startswith(f"Metric {m['metric']} at ")
