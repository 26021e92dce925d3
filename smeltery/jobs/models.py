"""Jobs that train a model on warehouse data and return its predictions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.jobs.settings import AS_OF, FORECAST_START, MODEL_CUTOFF, NIGHTLY_AS_OF
from smeltery.jobs.workspace import get_layers
from smeltery.models.anomalies import build_extract_alerts, flag_anomalous_days
from smeltery.models.forecast import forecast_categories
from smeltery.models.product_lines import predict_product_lines
from smeltery.models.recommendations import recommend_products
from smeltery.models.repurchase import score_repurchase
from smeltery.models.segments import segment_buyers
from smeltery.operators.shaping import union_by_name
from smeltery.sources.snapshot import read_snapshot
from smeltery.warehouse.gold import sales_lines
from smeltery.warehouse.silver import clean_sales


def customer_segments(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(get_layers(spark, location).sales_lines(), as_of)


def customer_repurchase_model(
    spark: SparkSession, location: str, as_of: dt.date = MODEL_CUTOFF
) -> DataFrame:
    """Return each customer's six-month repurchase probability and the actual outcome."""
    return score_repurchase(get_layers(spark, location).sales_lines(), as_of)


def category_sales_forecast(
    spark: SparkSession, location: str, as_of: dt.date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual weekly units per category for one quarter."""
    layers = get_layers(spark, location)
    return forecast_categories(layers.sales_lines(), layers.dim_products(), as_of)


def product_recommendations(
    spark: SparkSession, location: str, as_of: dt.date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten products per buyer, excluding those already purchased."""
    return recommend_products(get_layers(spark, location).sales_lines(), as_of)


def product_line_prediction(spark: SparkSession, location: str) -> DataFrame:
    """Predict the product line for unlabelled products, and for labelled ones as a cross-check."""
    return predict_product_lines(get_layers(spark, location).silver(schemas.PRODUCTS))


def daily_sales_anomalies(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Flag daily anomalies per country that suggest a missing, duplicated or corrupt extract."""
    layers = get_layers(spark, location)
    return flag_anomalous_days(layers.sales_lines(), layers.dim_customers(), as_of)


def nightly_extract_alerts(
    spark: SparkSession, folder: str, as_of: dt.date = NIGHTLY_AS_OF
) -> DataFrame:
    """Find days whose nightly extract was missing, truncated, duplicated or mispriced."""
    layers = get_layers(spark, folder)
    nightly_df = sales_lines(
        clean_sales(read_snapshot(spark, folder, schemas.NIGHTLY_SALES))
    )
    daily_flags_df = flag_anomalous_days(
        union_by_name([layers.sales_lines(), nightly_df]), layers.dim_customers(), as_of
    )
    return build_extract_alerts(daily_flags_df, since=AS_OF)
