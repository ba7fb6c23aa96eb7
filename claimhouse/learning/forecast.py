"""Forecast daily claim volume per region.

The total across regions is modelled as a linear trend with multiplicative weekday and month
seasonality, then allocated to regions. This top-down approach gives low-volume regions the same
well-estimated pattern as the largest ones.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_zero
from claimhouse.runtime.scratch import materialize

TRAINING_START = date(2020, 1, 1)
TRAINING_END = date(2023, 6, 30)
HORIZON_DAYS = 92

# Pseudocount of claims that shrinks each seasonal factor towards 1.
_PRIOR_CLAIMS = 20

# Half-life of the exponential decay used to weight claims when computing region shares.
_SHARE_HALF_LIFE_DAYS = 365


def forecast_daily_claims(
    ledger: DataFrame,
    start: date = TRAINING_START,
    end: date = TRAINING_END,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return ``forecast_claims`` and ``actual_claims`` for the ``horizon`` days after ``end``.

    Trains on ``start`` through ``end`` and covers only regions with a claim in that period.
    """
    if end < start or horizon < 1:
        raise ValueError(
            "There must be at least one day to learn from and one to forecast"
        )
    billed_date = F.col("billed_date")
    forecast_end = end + timedelta(days=horizon)
    daily_counts = materialize(
        ledger.filter(billed_date.between(start, forecast_end))
        .groupBy("region", billed_date)
        .agg(F.count("*").alias("claims"))
    )
    history = daily_counts.filter(billed_date <= end)
    calendar = ledger.sparkSession.tvf.explode(_date_range(start, forecast_end)).toDF(
        "billed_date"
    )
    return (
        _compute_region_shares(history, end)
        .withColumn(
            "billed_date", F.explode(_date_range(end + timedelta(days=1), forecast_end))
        )
        .join(_forecast_totals(history, calendar, end), "billed_date")
        .join(daily_counts, ["region", "billed_date"], "left")
        .select(
            "region",
            "billed_date",
            or_zero("claims").alias("actual_claims"),
            (F.col("share") * F.col("expected")).alias("forecast_claims"),
        )
    )


def _forecast_totals(history: DataFrame, calendar: DataFrame, end: date) -> DataFrame:
    """Return ``expected`` daily claims across all regions. Windows hold only one row per day."""
    billed_date = F.col("billed_date")
    observed = F.col("observed")
    global_window = Window.partitionBy()

    def fit_trend(series: Column) -> Column:
        offset = F.datediff(billed_date, F.lit(end))
        slope = or_zero(F.regr_slope(series, offset).over(global_window))
        mean_offset = F.avg(F.when(series.isNotNull(), offset)).over(global_window)
        return F.greatest(
            F.avg(series).over(global_window) + slope * (offset - mean_offset),
            F.lit(0.0),
        )

    def fit_seasonal_factor(season: Column, baseline: Column) -> Column:
        season_window = Window.partitionBy(season)
        predicted = or_zero(
            F.sum(F.when(observed.isNotNull(), baseline)).over(season_window)
        )
        return (or_zero(F.sum(observed).over(season_window)) + _PRIOR_CLAIMS) / (
            predicted + _PRIOR_CLAIMS
        )

    trend = F.col("trend")
    weekday_factor = F.col("weekday")
    month_factor = F.col("month")
    return (
        calendar.join(history, "billed_date", "left")
        .groupBy(billed_date)
        .agg(F.when(billed_date <= end, or_zero(F.sum("claims"))).alias("observed"))
        .withColumn("trend", fit_trend(observed))
        .withColumn("weekday", fit_seasonal_factor(F.dayofweek(billed_date), trend))
        .withColumn(
            "month", fit_seasonal_factor(F.month(billed_date), trend * weekday_factor)
        )
        # Refit on deseasonalized data so a partial year at either end does not bias the trend.
        .withColumn("trend", fit_trend(observed / month_factor))
        .select(billed_date, (trend * weekday_factor * month_factor).alias("expected"))
    )


def _compute_region_shares(history: DataFrame, end: date) -> DataFrame:
    decay = F.pow(0.5, F.datediff(F.lit(end), "billed_date") / _SHARE_HALF_LIFE_DAYS)
    region_weights = history.groupBy("region").agg(
        F.sum(F.col("claims") * decay).alias("weight")
    )
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy())
    return region_weights.select("region", share.alias("share"))


def _date_range(start: date, end: date) -> Column:
    return F.sequence(F.lit(start), F.lit(end))
