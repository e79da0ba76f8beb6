"""Monthly forecasts from a linear trend plus a calendar-month effect, per series.

For every series key the model is ``value(t) = intercept + slope * t + season(month)``,
where ``t`` counts months and ``season`` is the average residual of that calendar month
around the trend. Fitting is three grouped aggregations (trend moments, residual means)
over one row per series and month, so any number of series fit in one pass, and
forecasts for the next months come from a generated month sequence per series. Forecasts
are floored at zero because visitors and report counts cannot be negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearlens.operators.stats import ols_intercept, ols_slope


def month_index(month_col) -> F.Column:
    """Months since year 0: a linear time axis for monthly dates."""
    m = F.col(month_col) if isinstance(month_col, str) else month_col
    return (F.year(m) * 12 + F.month(m) - 1).cast("int")


def fit_trend_and_season(series: DataFrame, key: str, month: str = "month_start",
                         value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Per ``key``: trend (``slope``, ``intercept``, ``last_t``) and season per calendar month."""
    points = series.select(key, month_index(month).alias("t"), F.month(month).alias("moy"),
                           F.col(value).cast("double").alias("y"))
    trend = points.groupBy(key).agg(
        F.coalesce(ols_slope("t", "y"), F.lit(0.0)).alias("slope"),
        F.coalesce(ols_intercept("t", "y"), F.avg("y")).alias("intercept"),
        F.max("t").alias("last_t"))
    residuals = points.join(trend, key).select(
        key, "moy", (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"))
    season = residuals.groupBy(key, "moy").agg(F.avg("r").alias("season"))
    return trend, season


def forecast_months(trend: DataFrame, season: DataFrame, key: str, horizon: int = 12,
                    start_after: F.Column | None = None) -> DataFrame:
    """Forecasts for ``horizon`` months after each series' last month (or ``start_after``)."""
    base_t = F.col("last_t") if start_after is None else start_after
    future = trend.select(key, "slope", "intercept",
                          F.explode(F.sequence(base_t + 1, base_t + horizon)).alias("t"))
    future = future.withColumn("moy", (F.col("t") % 12 + 1).cast("int"))
    fitted = F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce("season", F.lit(0.0))
    return (future.join(season, [key, "moy"], "left")
            .select(key,
                    F.make_date((F.col("t") / 12).cast("int"), F.col("moy"), F.lit(1)).alias("month_start"),
                    F.greatest(fitted, F.lit(0.0)).alias("forecast")))
