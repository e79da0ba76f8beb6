"""Model jobs checked by brute force and on held-out data."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from yearlens.operators.forecast import fit_trend_and_season, forecast_months
from yearlens.plans import models
from yearlens.plans.attendance import monthly_venue_totals


def test_hotspot_assignment_is_nearest_centre(spark, sf001):
    points = models.located_reports(spark, sf001)
    model, features = models.fit_hotspots(points)
    centres = np.array(model.clusterCenters())
    assert centres.shape == (20, 2)
    rows = model.transform(features).select("lat", "lon", "cluster").collect()
    xy = np.array([(r.lat, r.lon) for r in rows])
    nearest = np.argmin(((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == np.array([r.cluster for r in rows])).all()
    summary = models.incident_hotspot_clusters(spark, sf001).collect()
    assert len(summary) == 20
    assert sum(r.incidents for r in summary) == len(rows)


def test_clearance_model_is_calibrated_on_held_out_reports(spark, sf001):
    scored = models.clearance_model(spark, sf001)
    rows = scored.where(~F.col("is_training")).select("cleared", "probability").collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    train_rate = scored.where("is_training").agg(F.avg("cleared")).first()[0]

    def log_loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))
    model_loss = sum(log_loss(r.probability, r.cleared) for r in rows) / len(rows)
    base_loss = sum(log_loss(train_rate, r.cleared) for r in rows) / len(rows)
    assert model_loss <= base_loss * 1.02
    assert scored.count() == scored.select("report_id").distinct().count()


def test_clearance_model_finds_a_planted_signal(spark):
    # Made-up reports: eight of ten with weapon w1 are cleared, two of ten with w0.
    rows = [(f"a{i % 3}", "none", "OTHER", f"w{i % 2}", "F", 1.0, 40.0, 1.0, float(i % 24), float(i % 7 + 1), 1.0,
             float((i % 2 == 1) != (i % 10 in (0, 1)))) for i in range(1500)]
    frame = spark.createDataFrame(rows, [*models.CATEGORICAL, *models.NUMERIC, "cleared"])
    fitted = models.clearance_pipeline().fit(frame.limit(1000))
    right = fitted.transform(frame).agg(F.avg((F.col("prediction") == F.col("cleared")).cast("int"))).first()[0]
    assert right > 0.75


def test_attendance_forecast_beats_the_mean_on_a_held_out_year(spark, sf001):
    monthly = monthly_venue_totals(spark, sf001).withColumnRenamed("visitors", "value")
    train = monthly.where(F.col("month_start") < "2024-01-01")
    held = {(r.venue_id, r.month_start): r.value
            for r in monthly.where(F.col("month_start") >= "2024-01-01").collect()}
    trend, season = fit_trend_and_season(train, "venue_id")
    fc = {(r.venue_id, r.month_start): r.forecast
          for r in forecast_months(trend, season, "venue_id", 12).collect()}
    means = {r.venue_id: r.m for r in train.groupBy("venue_id").agg(F.avg("value").alias("m")).collect()}
    keys = [k for k in held if k in fc]
    assert keys
    err_model = sum(abs(fc[k] - held[k]) for k in keys)
    err_mean = sum(abs(means[k[0]] - held[k]) for k in keys)
    assert err_model < err_mean


def test_forecasts_cover_twelve_following_months(spark, sf001):
    att = models.attendance_forecast(spark, sf001).collect()
    venues = {r.venue_id for r in att}
    assert len(att) == 12 * len(venues)
    last = monthly_venue_totals(spark, sf001).agg(F.max("month_start")).first()[0]
    ahead = {12 * (r.month_start.year - last.year) + r.month_start.month - last.month for r in att}
    assert ahead == set(range(1, 13))
    inc = models.incident_count_forecast(spark, sf001).collect()
    months = sorted({r.month_start for r in inc})
    assert len(months) == 12 and str(months[0]) == "2025-01-01"
    assert all(r.forecast_incidents >= 0 for r in inc)


def test_hotspots_find_current_reports_only_once(spark, sf001):
    clusters = models.incident_hotspot_clusters(spark, sf001)
    assert not [path for path in clusters.inputFiles() if "incidents.parquet" in path]
