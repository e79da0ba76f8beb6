"""Models over the crime reports and visitor figures, trained and applied on Spark.

* :func:`incident_hotspot_clusters` groups report coordinates into spatial clusters with
  MLlib's distributed k-means.
* :func:`clearance_model` trains a logistic regression predicting whether a report is
  cleared, on a repeatable hash split of current reports, and scores every current report.
* :func:`attendance_forecast` and :func:`incident_count_forecast` extend monthly series
  with a trend plus calendar-month effect (:mod:`yearlens.operators.forecast`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearlens.functions import text as tx
from yearlens.operators.forecast import fit_trend_and_season, forecast_months, month_index
from yearlens.operators.sampling import uniform_hash
from yearlens.plans.attendance import monthly_venue_totals
from yearlens.plans.incidents import current_incident_reports
from yearlens.session import work_root
from yearlens.sources.tables import read_table, written

HOTSPOT_CLUSTERS = 20
TRAIN_SHARE = 0.8


def located_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports with known coordinates (zero means unknown)."""
    return (current_incident_reports(spark, data_dir, ["lat", "lon"])
            .where((F.col("lat") != 0) & (F.col("lon") != 0))
            .select("report_id", "lat", "lon"))


def fit_hotspots(points: DataFrame, k: int = HOTSPOT_CLUSTERS, seed: int = 42):
    """Fit k-means on ``lat, lon``; return the model and the (uncached) feature frame.

    K-means keeps the points in memory itself while it iterates over them; caching the frame
    would make it decode every vector anew in each pass.
    """
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster",
                   maxIter=40).fit(features)
    return model, features


def incident_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = HOTSPOT_CLUSTERS,
                              seed: int = 42) -> DataFrame:
    """Twenty spatial clusters of report coordinates: centre, size and mean distance."""
    # Current versions are found once, not again for every pass over the points.
    points = located_reports(spark, data_dir).select("lat", "lon").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, features = fit_hotspots(points, k, seed)
        centres = spark.createDataFrame(
            [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
            "cluster int, center_lat double, center_lon double")
        assigned = model.transform(features).select("cluster", "lat", "lon")
        # The centre table has exactly k rows, so broadcasting it is bounded by construction.
        sizes = written(assigned.join(F.broadcast(centres), "cluster")
                        .groupBy("cluster", "center_lat", "center_lon")
                        .agg(F.count(F.lit(1)).alias("incidents"),
                             F.avg(F.sqrt((F.col("lat") - F.col("center_lat")) ** 2
                                          + (F.col("lon") - F.col("center_lon")) ** 2)).alias("mean_distance")))
    finally:
        points.unpersist()
    return (centres.join(sizes.drop("center_lat", "center_lon"), "cluster", "left")
            .fillna(0, ["incidents"])
            .select(F.col("cluster").cast("int"), "center_lat", "center_lon",
                    F.col("incidents").cast("bigint"), "mean_distance"))


CATEGORICAL = ("area", "premise", "category", "weapon", "sex")
NUMERIC = ("victim_age_known", "victim_age", "hour_known", "hour", "weekday", "severity")


def clearance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports with the model's inputs and the ``cleared`` label."""
    reports = current_incident_reports(
        spark, data_dir, ["area_id", "offense_code", "premise", "weapon_code", "victim_age",
                          "victim_sex", "occurred_time", "status"])
    codes = read_table(spark, data_dir, "offense_codes", ["offense_code", "category", "severity"])
    age_ok = F.coalesce(F.col("victim_age").between(1, 110), F.lit(False))
    hour = tx.hour_of_hhmm()
    return (reports.join(codes, "offense_code", "left").select(
        "report_id",
        F.coalesce(F.col("area_id").cast("string"), F.lit("none")).alias("area"),
        F.coalesce("premise", F.lit("none")).alias("premise"),
        F.coalesce("category", F.lit("UNKNOWN")).alias("category"),
        F.coalesce(F.col("weapon_code").cast("string"), F.lit("none")).alias("weapon"),
        F.coalesce("victim_sex", F.lit("none")).alias("sex"),
        age_ok.cast("double").alias("victim_age_known"),
        F.when(age_ok, F.col("victim_age")).otherwise(0).cast("double").alias("victim_age"),
        hour.isNotNull().cast("double").alias("hour_known"),
        F.coalesce(hour, F.lit(0)).cast("double").alias("hour"),
        tx.iso_weekday().cast("double").alias("weekday"),
        F.coalesce("severity", F.lit(0)).cast("double").alias("severity"),
        tx.is_cleared().cast("double").alias("cleared"),
        (uniform_hash(["report_id"], 7) < TRAIN_SHARE).alias("is_training")))


def clearance_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="cleared", regParam=0.01,
                               maxIter=50, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def clearance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each current report is cleared, from a model trained on 80% of them.

    Columns: ``report_id, is_training, cleared`` (the actual outcome), ``probability`` and
    ``prediction`` (probability at least 0.5).
    """
    data = clearance_features(spark, data_dir)
    # Cache the training rows only while the pipeline makes its passes over them.
    training = data.where("is_training").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = clearance_pipeline().fit(training)
    finally:
        training.unpersist()
    scored = fitted.transform(data)
    prob = vector_to_array("probability")[1]
    return scored.select("report_id", "is_training", F.col("cleared").cast("int").alias("cleared"),
                         prob.alias("probability"), F.col("prediction").cast("int").alias("prediction"))


def attendance_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Monthly visitors per venue for the ``horizon`` months after the data ends."""
    monthly = monthly_venue_totals(spark, data_dir).withColumnRenamed("visitors", "value")
    trend, season = fit_trend_and_season(monthly, "venue_id")
    end = monthly.select(F.max(month_index("month_start"))).scalar()
    return forecast_months(trend, season, "venue_id", horizon, start_after=end).select(
        "venue_id", "month_start", F.col("forecast").alias("forecast_visitors"))


def monthly_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per area and month over the whole span, zero for empty months."""
    reports = current_incident_reports(spark, data_dir, ["area_id"]).select(
        "area_id", F.trunc("occurred_on", "month").alias("month_start"))
    counts = reports.groupBy("area_id", "month_start").agg(F.count(F.lit(1)).alias("value"))
    work_root(spark)  # makes sure of a checkpoint folder
    counts = counts.checkpoint()  # small, and read many times by the fit
    first = counts.select(F.min("month_start")).scalar()
    last = counts.select(F.max("month_start")).scalar()
    areas = read_table(spark, data_dir, "areas", ["area_id"])
    grid = areas.select("area_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
                        .alias("month_start"))
    return (grid.join(counts, ["area_id", "month_start"], "left")
            .withColumn("value", F.coalesce("value", F.lit(0))))


def incident_count_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Monthly current reports per area for the ``horizon`` months after the data ends."""
    monthly = monthly_area_counts(spark, data_dir)
    trend, season = fit_trend_and_season(monthly, "area_id")
    end = monthly.select(F.max(month_index("month_start"))).scalar()
    return forecast_months(trend, season, "area_id", horizon, start_after=end).select(
        "area_id", "month_start", F.col("forecast").alias("forecast_incidents"))
