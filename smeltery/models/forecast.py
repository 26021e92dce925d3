"""Top-down weekly demand forecast: one overall seasonal curve, allocated to categories by recent sales.

A single category's weekly sales are too noisy to estimate seasonality, while the total shows it
clearly. The full history is used, with weights that decay exponentially with age.
"""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    zeroifnull,
)

from smeltery.reports.common import sum_by_category, units
from smeltery.sources.scratch import materialize

_WEEKS_PER_YEAR = 365.25 / 7
# Half-lives of the recency weights, in weeks, for the curve and for the category shares.
_CURVE_HALF_LIFE, _SHARE_HALF_LIFE = 104, 26
# Prior scales, in log units, for the intercept, the annual trend and two annual Fourier harmonics.
_PRIOR_SCALES = np.array([100, 0.15, 0.3, 0.3, 0.05, 0.05])
# Typical weekly error in log units. Larger errors are penalized linearly, not quadratically (Huber loss).
_NOISE_SCALE = 0.1


def forecast_categories(
    order_lines: DataFrame, products: DataFrame, start: dt.date, weeks: int = 13
) -> DataFrame:
    """Return forecast and actual units per category for `weeks` weeks from `start`.

    The forecast uses only order lines dated before `start`.
    """
    week = col("week")
    lines_in_range = order_lines.filter(
        col("order_date") < start + dt.timedelta(weeks=weeks)
    )
    week_offset = floor(datediff("order_date", lit(start)) / 7).alias("week")
    weekly_sales = materialize(
        sum_by_category(lines_in_range, products, week_offset, units())
    )
    history = weekly_sales.filter(week < 0).withColumn(
        "units", greatest("units", lit(0))
    )
    # Safe to collect: one value per calendar week, regardless of sales volume.
    weekly_totals = dict(
        history.filter(col("units") > 0).groupBy("week").sum("units").collect()
    )
    latest_week = max(weekly_totals, default=-1)
    weighted_total = sum(
        n * 2 ** ((w - latest_week) / _SHARE_HALF_LIFE)
        for w, n in weekly_totals.items()
    )
    factors = (
        _forecast_weekly_units(weekly_totals, weeks) / weighted_total
        if weekly_totals
        else np.zeros(weeks)
    )

    recency_weight = F.pow(2, least(week - latest_week, lit(0)) / _SHARE_HALF_LIFE)
    forecast = (
        history.groupBy("category")
        .agg(F.sum(col("units") * recency_weight).alias("level"))
        .select("*", posexplode(lit(factors.tolist())).alias("week", "factor"))
    )
    return forecast.join(weekly_sales, ["category", "week"], "left").select(
        "category",
        date_add(lit(start), week * 7).alias("week_start"),
        (col("level") * col("factor")).alias("forecast_units"),
        zeroifnull("units").alias("actual_units"),
    )


def _forecast_weekly_units(weekly_totals: dict[int, int], weeks: int) -> np.ndarray:
    """Forecast units for weeks 0, 1, ... from past (negative) weeks, as trend times seasonality.

    A ridge penalty shrinks trend and seasonality toward zero until the data supports them, so the
    same model works with as little as one week of history. Outliers are downweighted, so a
    duplicated extract or an incorrect date does not distort the fit.
    """
    past_weeks = np.array(sorted(weekly_totals))
    design = _build_design_matrix(past_weeks, past_weeks[-1])
    log_units = np.log([float(weekly_totals[week]) for week in past_weeks])
    recency_weights = 2.0 ** ((past_weeks - past_weeks[-1]) / _CURVE_HALF_LIFE)
    abs_residuals = np.zeros(len(past_weeks))
    for _ in range(30):
        weighted_design = (
            design.T
            * recency_weights
            / (_NOISE_SCALE * np.maximum(abs_residuals, _NOISE_SCALE))
        )
        coefs = np.linalg.solve(
            weighted_design @ design + np.diag(_PRIOR_SCALES**-2),
            weighted_design @ log_units,
        )
        abs_residuals = np.abs(log_units - design @ coefs)
    return np.exp(
        np.minimum(
            _build_design_matrix(np.arange(weeks), past_weeks[-1]) @ coefs,
            log_units.max() + 1,
        )
    )


def _build_design_matrix(weeks: np.ndarray, origin: int) -> np.ndarray:
    years = (weeks - origin) / _WEEKS_PER_YEAR
    fourier_terms = [
        trig_fn(2 * np.pi * harmonic * years)
        for harmonic in (1, 2)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack([np.ones_like(years), years, *fourier_terms])
