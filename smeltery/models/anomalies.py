"""Detect days on which a country's sales suggest a faulty extract rather than normal variation.

A country's baseline volume is its rolling level over the surrounding weeks times a weekday factor,
and its dispersion is also estimated from the data. Medians and trimmed means keep anomalous days
from distorting the baseline. A faulty extract often affects all countries, so each signal is also
pooled per day, which reveals faults in countries with too little volume to detect them alone.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    avg,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    log,
    median,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from smeltery.operators.cleansing import drop_null_keys
from smeltery.reports.common import line_count, revenue, add_country
from smeltery.schemas import FACT_SALES, GOLD_SCHEMAS
from smeltery.sources.scratch import materialize

EXTRACT_FAULTS = ("missing", "doubled", "corrupt")

_BASELINE_WINDOW_DAYS = 14
# A gap of more than this many days between sales dates starts a new trading period.
_MAX_GAP_DAYS = 366
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_TO_STDDEV = 1.4826
# Half the log price shift caused by a decimal point that is off by one place.
_HALF_LOG_10 = math.log(10) / 2


def flag_anomalous_days(
    order_lines: DataFrame, customers: DataFrame, as_of: dt.date, threshold: float = 4.0
) -> DataFrame:
    """Flag anomalies, with one row per country for each trading day and any other day with lines.

    The trading period extends from the start of the longest run of sales dates to the day before
    `as_of`, so the most recent days are reported even if no data arrived for them.

    Volume is measured in orders, so a single bulk order does not trigger an alert. `orders` and
    `repeat_share` are approximate, within a few percent, and the two scores are in standard
    deviations from the baseline. `anomaly` is null on a normal day, and otherwise one of:

    - 'misdated': the date is outside the trading period;
    - 'doubled': about half of the lines, or more, are duplicates;
    - 'missing' or 'surge': far fewer, or far more, orders than expected;
    - 'corrupt': the overall price level is off by roughly an order of magnitude or more.
    """
    daily_metrics = materialize(_aggregate_daily_metrics(order_lines, customers))
    days = (
        _fill_missing_days(daily_metrics, as_of)
        .transform(_add_baselines)
        .transform(_add_pooled_residuals)
        .transform(_add_anomaly_scores)
    )
    orders = col("orders")
    expected = col("expected_orders")
    duplicate_score = greatest("repeats", "day_repeats")
    min_volume_score = least("volume_score", "day_score")

    def is_price_anomaly(score_col: str, shift_col: str) -> Column:
        return (F.abs(score_col) > threshold) & (F.abs(shift_col) > _HALF_LOG_10)

    anomaly = (
        when(~col("trading"), "misdated")
        .when((duplicate_score > threshold) & (col("repeat_share") >= 0.4), "doubled")
        .when(
            (min_volume_score < -threshold) & (orders + 0.5 < 0.5 * expected), "missing"
        )
        .when(is_price_anomaly("price_score", "shift"), "corrupt")
        .when(
            is_price_anomaly("day_price_score", "day_shift") & isnotnull("shift"),
            "corrupt",
        )
        .when((col("volume_score") > threshold) & (orders > 1.75 * expected), "surge")
    )
    return days.select(
        *(
            "country",
            "order_date",
            "line_count",
            "revenue",
            "orders",
            "expected_orders",
        ),
        *("repeat_share", "volume_score", "price_score"),
        anomaly.alias("anomaly"),
    )


def build_extract_alerts(days: DataFrame, since: dt.date) -> DataFrame:
    """Return one alert per date and fault found by `flag_anomalous_days`, from `since` onward.

    Each alert reports the number of affected `countries`, the largest of them, and their share of
    the day's expected orders, which is close to 1 if the whole extract is affected.
    """
    expected = col("expected_orders")
    share = try_divide(expected, F.sum(expected).over(Window.partitionBy("order_date")))
    return (
        days.filter(col("order_date") >= since)
        .withColumn("share", share)
        .filter(col("anomaly").isin(*EXTRACT_FAULTS))
        .groupBy("order_date", col("anomaly").alias("fault"))
        .agg(
            count("*").alias("countries"),
            F.max(struct(expected, "country"))["country"].alias("largest_country"),
            F.round(F.sum("share"), 3).alias("affected_share"),
            F.sum("line_count").alias("line_count"),
        )
    )


def _aggregate_daily_metrics(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    dated_lines = drop_null_keys(order_lines, ["order_date"]).withColumn(
        "fingerprint", xxhash64(*GOLD_SCHEMAS[FACT_SALES].names)
    )
    distinct_share = approx_count_distinct("fingerprint") / count("*")
    return (
        add_country(dated_lines, customers)
        .groupBy("country", "order_date")
        .agg(
            line_count(),
            revenue(),
            approx_count_distinct("order_number").alias("orders"),
            greatest(1 - distinct_share, lit(0.0)).alias("repeat_share"),
            avg(log("price")).alias("price_level"),
        )
    )


def _find_trading_start(daily_metrics: DataFrame, as_of: dt.date) -> dt.date | None:
    """Return the start of the run with the most sales dates. A mistyped year forms a separate run."""
    # Safe to collect: at most one row per calendar day, regardless of sales volume.
    sales_dates = (
        daily_metrics.filter(col("order_date") < as_of)
        .select("order_date")
        .distinct()
        .collect()
    )
    runs: list[list[dt.date]] = []
    for (day,) in sorted(sales_dates):
        if not runs or (day - runs[-1][-1]).days > _MAX_GAP_DAYS:
            runs.append([])
        runs[-1].append(day)
    return max(reversed(runs), key=len)[0] if runs else None


def _fill_missing_days(daily_metrics: DataFrame, as_of: dt.date) -> DataFrame:
    """Add zero-filled rows for each country's missing trading days, and the `trading` flag."""
    start_date = lit(_find_trading_start(daily_metrics, as_of)).cast("date")
    trading_dates = sequence(start_date, date_sub(lit(as_of), 1))
    date_spine = (
        daily_metrics.select("country")
        .distinct()
        .select(
            "country",
            explode(trading_dates).alias("order_date"),
            lit(True).alias("trading"),
        )
    )
    return daily_metrics.join(date_spine, ["country", "order_date"], "full").fillna(
        {
            "line_count": 0,
            "revenue": 0,
            "orders": 0,
            "repeat_share": 0.0,
            "trading": False,
        }
    )


def _country_window() -> WindowSpec:
    return Window.partitionBy("country", "trading")


def _add_baselines(days: DataFrame) -> DataFrame:
    """Add `expected_orders`, the log price `shift`, and the baseline duplicate rate.

    Days with no lines from any country are excluded from the rolling level. They are forward-filled
    from the last day with data, so an outage remains detectable however long it lasts.
    """
    has_data = F.max("line_count").over(Window.partitionBy("order_date")) > 0
    weekday_window = Window.partitionBy("country", "trading", weekday("order_date"))
    level_window = Window.partitionBy("country", "trading", "delivered").orderBy(
        "order_date"
    )
    orders = col("orders")
    seasonality = col("weekday_factor")
    # Additive smoothing of both medians shrinks the factor toward 1 for low-volume countries.
    weekday_factor = (median(orders).over(weekday_window) + 2) / (
        median(orders).over(_country_window()) + 2
    )
    adjusted_orders = collect_list(orders / seasonality).over(
        level_window.rowsBetween(-_BASELINE_WINDOW_DAYS, _BASELINE_WINDOW_DAYS)
    )
    level = last(when(col("delivered"), _trimmed_mean(col("nearby"))), ignorenulls=True)
    expected = level.over(_country_window().orderBy("order_date")) * seasonality
    return (
        days.withColumn("delivered", has_data)
        .repartition("country")
        .withColumn("weekday_factor", weekday_factor)
        .withColumn("nearby", adjusted_orders)
        .withColumn("expected_orders", when(col("trading"), expected).otherwise(0.0))
        .withColumn(
            "shift", col("price_level") - median("price_level").over(_country_window())
        )
        .withColumn("usual_repeats", avg("repeat_share").over(_country_window()))
        .drop("nearby")
    )


def _add_pooled_residuals(days: DataFrame) -> DataFrame:
    """Add per-country residuals, and `day_`-prefixed residuals pooled across all countries."""
    date_window = Window.partitionBy("order_date")
    orders = col("orders")
    expected = col("expected_orders")
    # If half of the lines are duplicates, every order was sent twice.
    duplicates, expected_duplicates = (
        2 * col(share_col) * orders for share_col in ("repeat_share", "usual_repeats")
    )

    def sum_by_date(value: Column) -> Column:
        return F.sum(value).over(date_window)

    return days.withColumns(
        {
            "excess": _poisson_residual(orders, expected),
            "day_excess": _poisson_residual(sum_by_date(orders), sum_by_date(expected)),
            "repeats": _poisson_residual(
                duplicates, expected_duplicates, least_mean=0.05
            ),
            "day_repeats": _poisson_residual(
                sum_by_date(duplicates),
                sum_by_date(expected_duplicates),
                least_mean=0.05,
            ),
            "dearness": col("shift") * sqrt(orders),
            "day_dearness": try_divide(
                sum_by_date(col("shift") * orders), sqrt(sum_by_date(orders))
            ),
            "day_shift": median("shift").over(date_window),
        }
    )


def _add_anomaly_scores(days: DataFrame) -> DataFrame:
    """Scale residuals by the country's MAD-based standard deviation, floored at 1."""

    def standardize(residual_col: str) -> Column:
        robust_stddev = _MAD_TO_STDDEV * median(F.abs(residual_col)).over(
            _country_window()
        )
        return col(residual_col) / greatest(robust_stddev, lit(1.0))

    return days.withColumns(
        {
            "volume_score": standardize("excess"),
            "day_score": standardize("day_excess"),
            "price_score": standardize("dearness"),
            "day_price_score": standardize("day_dearness"),
        }
    )


def _poisson_residual(
    observed: Column, expected: Column, least_mean: float = 0.5
) -> Column:
    """Return the Poisson deviance residual, whose standard deviation is about 1 at any sales volume."""
    mean = greatest(expected, lit(least_mean))
    deviance = 2 * (zeroifnull(observed * log(observed / mean)) - (observed - mean))
    return signum(observed - mean) * sqrt(F.abs(deviance))


def _trimmed_mean(values: Column) -> Column:
    """Return the mean of an array, excluding the lowest and highest 25% of its values."""
    trim_count = (size(values) / 4).cast("int")
    trimmed_size = size(values) - 2 * trim_count
    trimmed_values = F.slice(sort_array(values), trim_count + 1, trimmed_size)
    return aggregate(trimmed_values, lit(0.0), lambda acc, x: acc + x) / trimmed_size
