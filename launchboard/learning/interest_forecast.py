"""Forecast interest using a daily growth rate that depends on proximity to the release date."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchboard.functions.measures import log1p_count
from launchboard.learning.features import ROUNDING_DECIMALS

MIN_LEAD_DAYS = 21

# The growth rate is assumed constant beyond this many days from the release.
_CURVE_DAYS = 364
# Growth in small counts is noisy, so observations are weighted by their count, up to this cap.
_FULL_WEIGHT_COUNT = 50
_MAX_LOG_GROWTH = 20.0


def backtest_interest(
    snapshots_df: DataFrame, min_lead_days: int = MIN_LEAD_DAYS
) -> DataFrame:
    """Forecast interest for the latest snapshot and return it alongside the actual values.

    The cutoff is the most recent snapshot that is at least ``min_lead_days`` older.
    """
    snapshot_dates = snapshots_df.agg(F.collect_set("snapshot_date")).first()[0]
    target_date = max(snapshot_dates, default=date.max)
    # If no snapshot is old enough, the null cutoff matches no rows and the forecast is empty.
    cutoff = max(
        (
            day
            for day in snapshot_dates
            if target_date - day >= timedelta(min_lead_days)
        ),
        default=None,
    )
    actuals_df = snapshots_df.filter(F.col("snapshot_date") == target_date).select(
        "game_id", F.col("added").alias("actual_added")
    )
    lead_days = (target_date - cutoff).days if cutoff else 0
    return (
        forecast_interest(snapshots_df, cutoff, lead_days)
        .join(actuals_df, "game_id", "left")
        .select(
            "game_id", "cutoff_date", "cutoff_added", "actual_added", "predicted_added"
        )
    )


def forecast_interest(
    snapshots_df: DataFrame, cutoff: date | None, lead_days: int
) -> DataFrame:
    """Forecast each title's interest ``lead_days`` after the cutoff, ignoring later snapshots."""
    history_df = snapshots_df.filter(
        (F.col("snapshot_date") <= F.lit(cutoff)) & F.isnotnull("added")
    )
    daily_growth, undated_growth = _fit_growth_curve(history_df)

    # Derive the log growth over the lead time for each title age from the curve's cumulative sum.
    cumulative_growth = np.cumsum(
        np.pad(daily_growth, (lead_days + 1, lead_days), mode="edge")
    )
    growth_by_age = (
        cumulative_growth[lead_days:]
        - cumulative_growth[: len(cumulative_growth) - lead_days]
    )
    age_index = F.datediff("snapshot_date", "released") + (_CURVE_DAYS + lead_days)
    log_growth = F.when(F.isnull("released"), undated_growth * lead_days).otherwise(
        F.get(
            F.lit(growth_by_age),
            F.greatest(F.lit(0), F.least(age_index, F.lit(len(growth_by_age) - 1))),
        )
    )
    growth_factor = F.exp(F.least(log_growth, F.lit(_MAX_LOG_GROWTH)))
    # Rounding to an integer leaves small counts unchanged, which is their most likely outcome.
    predicted_added = F.rint(F.greatest("added", F.lit(0)) * growth_factor)
    return history_df.filter(F.col("snapshot_date") == F.lit(cutoff)).select(
        "game_id",
        F.col("snapshot_date").alias("cutoff_date"),
        F.col("added").alias("cutoff_added"),
        predicted_added.alias("predicted_added"),
    )


def _fit_growth_curve(history_df: DataFrame) -> tuple[np.ndarray, float]:
    """Return the daily log growth for each age on the curve, and the rate for undated titles."""
    title_window = Window.partitionBy("game_id").orderBy("snapshot_date")
    elapsed_days = F.datediff(
        "snapshot_date", F.lag("snapshot_date").over(title_window)
    )
    previous_added = F.lag("added", default=0).over(title_window)
    intervals_df = history_df.select(
        elapsed_days.alias("days"),
        (F.datediff("snapshot_date", "released") - elapsed_days / 2).alias("age"),
        (log1p_count("added") - log1p_count(previous_added)).alias("growth"),
        F.least(previous_added, F.lit(_FULL_WEIGHT_COUNT)).alias("weight"),
    ).filter(F.col("weight") > 0)
    age, weight = F.col("age"), F.col("weight")
    week = F.rint(F.signum(age) * F.least(F.abs(age), F.lit(_CURVE_DAYS)) / 7)
    rate = F.sum(weight * F.col("growth")) / F.sum(weight * F.col("days"))
    # Safe to collect: at most one row per week of the curve, plus one for undated titles.
    rates_by_week = dict(
        intervals_df.groupBy(week).agg(F.round(rate, ROUNDING_DECIMALS)).collect()
    )

    undated_rate = rates_by_week.pop(None, 0.0)
    weeks = sorted(rates_by_week) or [0.0]
    ages = np.arange(-_CURVE_DAYS, _CURVE_DAYS + 1) + 0.5
    return (
        np.interp(ages / 7, weeks, [rates_by_week.get(week, 0.0) for week in weeks]),
        undated_rate,
    )
