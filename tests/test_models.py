"""Forecast and anomaly baseline, checked on held-out points of built series."""

import datetime as dt


from vigil.plans.models import fit_baseline, forecast, score

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
POINTS = "name string, series string, ts timestamp, value double"


def test_linear_forecast_predicts_held_out_point(spark):
    # A leaking container: 1 MB per hour plus a small wobble.
    pts = [("m", "s", T0 + dt.timedelta(minutes=10 * i), 1e8 + 1e6 * i / 6 + (5e3 if i % 2 else -5e3))
           for i in range(6 * 24)]
    train, held = pts[:-36], pts[-1]
    df = spark.createDataFrame(train, POINTS)
    horizon = held[2] - train[-1][2]
    r = forecast(df, ["name", "series"], horizon).collect()[0]
    assert r["forecast_ts"].replace(tzinfo=dt.timezone.utc) == held[2]
    assert abs(r["forecast_value"] - held[3]) / held[3] < 1e-3
    assert abs(r["slope_per_hour"] - 1e6) / 1e6 < 1e-2


def test_baseline_flags_spike_only(spark):
    train = [("m", "s", T0 + dt.timedelta(seconds=10 * i), 100.0 + (i % 5)) for i in range(100)]
    new = [("m", "s", T0 + dt.timedelta(hours=1), 102.0), ("m", "s", T0 + dt.timedelta(hours=2), 500.0)]
    model = fit_baseline(spark.createDataFrame(train, POINTS))
    out = score(model, spark.createDataFrame(new, POINTS)).orderBy("ts").collect()
    assert [r["anomalous"] for r in out] == [False, True]
