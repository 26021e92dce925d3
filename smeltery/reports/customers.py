"""Customer reports on purchases, RFM scores, retention and demographics."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    lit,
    median,
    when,
)

from smeltery.functions.dates import completed_years, month_index
from smeltery.functions.numbers import total
from smeltery.functions.text import fill_unknown
from smeltery.operators.cleansing import drop_null_keys
from smeltery.operators.ranking import add_running_totals
from smeltery.reports.common import line_count, order_month, orders, revenue, units
from smeltery.sources.scratch import materialize

RFM_MEASURES = ("recency_days", "frequency", "monetary")
_MAX_RFM_SCORE = 5


def summarize_purchases(
    lines: DataFrame, customers: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return orders, units, revenue and recency for every customer, including non-buyers."""
    purchases = lines.groupBy("customer_id").agg(
        orders(),
        units(),
        revenue(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        customers.select("customer_id")
        .join(purchases, "customer_id", "left")
        .fillna(0, ["orders", "units", "revenue"])
        .withColumn("days_since_last_order", datediff(lit(as_of), "last_order_date"))
    )


def compute_rfm_measures(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value from orders on or before `as_of`."""
    lines_to_date = drop_null_keys(lines, ["customer_id"]).filter(
        col("order_date") <= as_of
    )
    return lines_to_date.groupBy("customer_id").agg(
        datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
        orders().alias("frequency"),
        revenue().alias("monetary"),
    )


def compute_rfm_scores(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the exact share of buyers who rank strictly lower.

    Ranking the distinct values yields at most fifteen thresholds. Comparing buyers against those
    avoids a skewed join on measure values that many buyers share.
    """
    buyers = materialize(compute_rfm_measures(lines, as_of))
    sort_keys = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = buyers.unpivot(
        [], [key.alias(name) for name, key in sort_keys.items()], "measure", "merit"
    )
    counts = values.groupBy("measure", "merit").count()
    ranked = add_running_totals(
        counts, [col("merit")], {"buyers": col("count")}, ["measure"]
    )
    value_score = expr(f"1 + {_MAX_RFM_SCORE} * (buyers - count) div buyers_total")
    thresholds = ranked.groupBy("measure", value_score).agg(F.min("merit")).collect()

    scores = dict.fromkeys(sort_keys, lit(1))
    for measure, score, threshold in sorted(thresholds):
        scores[measure] = when(sort_keys[measure] >= threshold, score).otherwise(
            scores[measure]
        )
    return buyers.withColumns(scores)


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    months_since = month_index("order_month") - month_index("cohort_month")
    cohort_activity = (
        _aggregate_customer_months(lines)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def compute_monthly_buyer_lifecycle(lines: DataFrame) -> DataFrame:
    """Count new, retained and returning buyers per month, and those inactive the next month."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    month = month_index("order_month")
    customer_months = _aggregate_customer_months(lines).withColumns(
        {
            "since_previous": month - lag(month).over(customer_window),
            "until_next": lead(month).over(customer_window) - month,
        }
    )
    since_previous = col("since_previous")
    return customer_months.groupBy("order_month").agg(
        count("*").alias("active_customers"),
        count_if(since_previous.isNull()).alias("new_customers"),
        count_if(since_previous == 1).alias("retained_customers"),
        count_if(since_previous > 1).alias("returning_customers"),
        count_if(~col("until_next").eqNullSafe(1)).alias("lapsing_customers"),
    )


def compute_order_gaps(lines: DataFrame, inactivity_days: int = 90) -> DataFrame:
    """Summarize the gaps between each repeat customer's distinct order dates.

    A gap longer than `inactivity_days` starts a new active period, counted in `buying_spells`.
    """
    order_dates = lines.select("customer_id", "order_date").dropna().distinct()
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        order_dates.withColumn("gap", datediff("order_date", previous_date))
        .filter(col("gap").isNotNull())
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).alias("order_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            (count_if(col("gap") > inactivity_days) + 1).alias("buying_spells"),
        )
    )


def compute_demographic_breakdown(
    lines: DataFrame, customers: DataFrame, as_of: dt.date
) -> DataFrame:
    """Aggregate customers, buyers and revenue by country, gender, marital status and age band."""
    purchases = lines.groupBy("customer_id").agg(line_count(), revenue())
    return (
        customers.join(purchases, "customer_id", "left")
        .groupBy(
            "country", "gender", "marital_status", _age_band(as_of).alias("age_band")
        )
        .agg(
            count("*").alias("customers"),
            count("line_count").alias("buyers"),
            total("line_count").alias("line_count"),
            total("revenue").alias("revenue"),
        )
    )


def _aggregate_customer_months(lines: DataFrame) -> DataFrame:
    valid_lines = drop_null_keys(lines, ["customer_id", "order_date"])
    return valid_lines.groupBy("customer_id", order_month()).agg(revenue())


def _age_band(as_of: dt.date) -> Column:
    age = completed_years("birth_date", as_of)
    return fill_unknown(
        when(age < 30, "under 30")
        .when(age < 45, "30-44")
        .when(age < 60, "45-59")
        .when(age >= 60, "60 and over")
    )
