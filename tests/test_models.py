"""Evaluate models on held-out data and check for target leakage."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, pmod, when

from smeltery import schemas
from smeltery.jobs import models
from smeltery.jobs.settings import AS_OF, FORECAST_START, MODEL_CUTOFF
from smeltery.jobs.workspace import get_layers
from smeltery.models.anomalies import build_extract_alerts, flag_anomalous_days
from smeltery.models.forecast import forecast_categories
from smeltery.models.product_lines import predict_product_lines
from smeltery.models.repurchase import _compute_day_weights, score_repurchase
from smeltery.models.segments import segment_buyers
from smeltery.reports.common import add_category
from smeltery.warehouse.gold import sales_lines
from smeltery.warehouse.silver import PRODUCT_LINE_BY_CODE, clean_sales
from tests.support import connect_duckdb, make_df, collect_rows, make_sales_row


@pytest.fixture(params=["sample_data", "hostile_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def layers(spark, sample_data):
    return get_layers(spark, sample_data)


@pytest.fixture
def large_layers(spark, large_data):
    return get_layers(spark, large_data)


def make_sales_lines(spark, rows):
    return sales_lines(
        clean_sales(make_df(spark, schemas.BRONZE_SCHEMAS[schemas.SALES], rows))
    )


def get_purchases_by_customer(folder, start_date, end_date):
    query = f"""select sls_cust_id, list(distinct sls_prd_key) from silver_sales
        where sls_cust_id is not null and sls_order_dt between '{start_date}' and '{end_date}'
        group by all"""
    rows = connect_duckdb(folder, "silver_sales").sql(query).fetchall()
    return {customer: set(products) for customer, products in rows}


def compute_roc_auc(scored_pdf):
    positive_scores = scored_pdf.score[scored_pdf.repurchased]
    negative_scores = scored_pdf.score[~scored_pdf.repurchased]
    return np.greater.outer(
        positive_scores.to_numpy(), negative_scores.to_numpy()
    ).mean()


def test_segments_are_compact_and_ordered_by_spend(spark, sample_data):
    buyers_pdf = models.customer_segments(spark, sample_data).toArrow().to_pandas()
    log_features = np.log1p(
        buyers_pdf[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    by_segment = scaled_features.groupby(buyers_pdf.segment)
    assert list(by_segment.groups) == [0, 1, 2, 3, 4]
    assert by_segment.monetary.mean().is_monotonic_increasing
    assert (
        (scaled_features - by_segment.transform("mean")) ** 2
    ).to_numpy().mean() <= 0.4


def test_every_buyer_gets_a_segment(spark, hostile_data):
    expected = (
        connect_duckdb(hostile_data, "customer_rfm_scores")
        .sql("from customer_rfm_scores")
        .fetchall()
    )
    actual = collect_rows(models.customer_segments(spark, hostile_data))
    assert sorted(row[:4] for row in actual) == sorted(row[:4] for row in expected)
    assert {row[4] for row in actual} <= {0, 1, 2, 3, 4}


@pytest.mark.parametrize("prices", [[5], [5, 5, 5], [5, 5, 900]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, prices):
    sales_df = make_sales_lines(
        spark,
        [make_sales_row(customer=n, price=price) for n, price in enumerate(prices)],
    )
    segments = sorted(
        collect_rows(segment_buyers(sales_df, AS_OF), "monetary", "segment")
    )
    assert segments == [(price, int(price > 5)) for price in prices]


def test_repurchase_scores_all_customers_with_history(spark, folder, sample_data):
    scored_pdf = models.customer_repurchase_model(spark, folder).toArrow().to_pandas()
    history = get_purchases_by_customer(folder, "0001-01-01", "2024-06-30")
    holdout = get_purchases_by_customer(folder, "2024-07-01", "2024-12-31")
    assert sorted(scored_pdf.customer_id) == sorted(history)
    assert (
        set(scored_pdf.customer_id[scored_pdf.repurchased])
        == history.keys() & holdout.keys()
    )
    assert scored_pdf.score.between(0, 1).all()
    if folder == sample_data:
        assert compute_roc_auc(scored_pdf) >= 0.75


def test_repurchase_is_robust_to_placeholder_date(layers):
    is_sampled = pmod(F.hash("order_number", "product_key"), 3) == 0
    order_date = when(is_sampled, dt.date(2024, 3, 15)).otherwise(col("order_date"))
    scored_df = score_repurchase(
        layers.sales_lines().withColumn("order_date", order_date), MODEL_CUTOFF
    )
    assert compute_roc_auc(scored_df.toArrow().to_pandas()) >= 0.75


def test_high_volume_days_get_lower_but_nonzero_weights(spark):
    buyer_counts = {dt.date(2024, 1, day): 10 for day in range(1, 29)}
    buyer_counts |= {
        dt.date(2024, 2, 1): 300,
        dt.date(2024, 2, 2): 330,
        dt.date(2024, 2, 3): 3000,
    }
    rows = [(day,) for day, count in buyer_counts.items() for _ in range(count)]
    weights_df = _compute_day_weights(
        make_df(spark, "order_date date", rows), MODEL_CUTOFF
    )
    actual = [weight for _, weight in sorted(collect_rows(weights_df))[-4:]]
    assert actual == pytest.approx([0.999, 0.5, 0.452, 0.01], abs=0.001)


def test_repurchase_scores_ignore_holdout_orders(layers):
    def compute_scores(df):
        return dict(
            collect_rows(score_repurchase(df, MODEL_CUTOFF), "customer_id", "score")
        )

    sales_df = layers.sales_lines()
    assert compute_scores(
        sales_df.where(col("order_date") < MODEL_CUTOFF)
    ) == pytest.approx(compute_scores(sales_df))


def test_repurchase_returns_default_score_without_training_data(spark):
    sales_df = make_sales_lines(spark, [make_sales_row(day=20240630)])
    assert collect_rows(score_repurchase(sales_df, MODEL_CUTOFF)) == [(1, 0.5, False)]


def test_forecast_covers_every_category_and_beats_recent_mean_baseline(
    spark, folder, sample_data
):
    weekly_sales = connect_duckdb(folder, "described_facts").sql(
        f"""select category, floor((order_date - date '{FORECAST_START}') / 7)::int,
            coalesce(sum(quantity), 0)
        from described_facts where order_date is not null group by all"""
    )
    units_sold = Counter(
        {(category, week): units for category, week, units in weekly_sales.fetchall()}
    )
    forecasts = collect_rows(models.category_sales_forecast(spark, folder))
    assert sorted(
        (category, week_start, actual) for category, week_start, _, actual in forecasts
    ) == [
        (
            category,
            FORECAST_START + dt.timedelta(weeks=week),
            units_sold[category, week],
        )
        for category in sorted({category for category, week in units_sold if week < 0})
        for week in range(13)
    ]
    assert all(0 <= forecast < math.inf for _, _, forecast, _ in forecasts)
    if folder == sample_data:
        baseline = {
            c: sum(units_sold[c, week] for week in range(-13, 0)) / 13
            for c, *_ in forecasts
        }
        abs_error = sum(abs(forecast - actual) for _, _, forecast, actual in forecasts)
        assert abs_error < sum(
            abs(baseline[category] - actual) for category, _, _, actual in forecasts
        )


@pytest.mark.parametrize("weeks", [30, 52, 59, 10_000])
def test_forecast_beats_recent_mean_baseline_across_history_lengths(
    large_layers, weeks
):
    order_date = col("order_date")
    sales_df = large_layers.sales_lines()
    products_df = large_layers.dim_products()
    history_df = sales_df.where(
        order_date >= FORECAST_START - dt.timedelta(weeks=weeks)
    )
    forecasts = collect_rows(
        forecast_categories(history_df, products_df, FORECAST_START)
    )
    last_quarter_df = sales_df.where(
        datediff(lit(FORECAST_START), order_date).between(1, 13 * 7)
    )
    units_sold = dict(
        collect_rows(
            add_category(last_quarter_df, products_df)
            .groupBy("category")
            .sum("quantity")
        )
    )
    abs_error = sum(abs(forecast - actual) for _, _, forecast, actual in forecasts)
    assert abs_error < 0.7 * sum(
        abs(units_sold.get(c, 0) / 13 - actual) for c, _, _, actual in forecasts
    )


def test_category_without_recent_sales_gets_positive_forecast(spark):
    products_df = make_df(
        spark, "product_key string, category string", [("P1", "Old"), ("P2", "New")]
    )
    sales_df = make_sales_lines(
        spark,
        [make_sales_row(day=20180110), make_sales_row(product="P2", day=20240920)],
    )
    forecasts = collect_rows(
        forecast_categories(sales_df, products_df, FORECAST_START, weeks=1)
    )
    (_, _, new_category_units, _), (_, _, old_category_units, _) = sorted(forecasts)
    assert 0 < old_category_units < new_category_units < 3


def test_forecast_ignores_holdout_orders_and_is_robust_to_single_day_spike(layers):
    def compute_forecast(df):
        forecast_df = forecast_categories(df, layers.dim_products(), FORECAST_START)
        return {
            (category, week_start): units
            for category, week_start, units, _ in collect_rows(forecast_df)
        }

    sales_df = layers.sales_lines()
    baseline = compute_forecast(sales_df)
    assert compute_forecast(
        sales_df.where(col("order_date") < FORECAST_START)
    ) == pytest.approx(baseline)
    spike_df = sales_df.withColumn("order_date", lit(dt.date(2024, 9, 2)))
    assert sum(compute_forecast(sales_df.union(spike_df)).values()) == pytest.approx(
        sum(baseline.values()), rel=0.1
    )


def test_recommendations_are_unpurchased_complete_and_beat_best_sellers(
    spark, folder, sample_data
):
    history = {
        c: p - {None}
        for c, p in get_purchases_by_customer(
            folder, "0001-01-01", "2024-06-30"
        ).items()
    }
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    recommendations = defaultdict(list)
    for customer, *entry in sorted(
        collect_rows(models.product_recommendations(spark, folder))
    ):
        recommendations[customer].append(entry)
    assert recommendations.keys() == {
        c for c, purchased in history.items() if 0 < len(purchased) < len(buyer_counts)
    }

    holdout = defaultdict(
        set, get_purchases_by_customer(folder, "2024-07-01", "2024-12-31")
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = best_seller_hits = 0
    for customer, entries in recommendations.items():
        ranks, products, scores = zip(*entries)
        unpurchased = [
            product for product in best_sellers if product not in history[customer]
        ]
        assert ranks == tuple(range(1, min(10, len(unpurchased)) + 1))
        assert len(set(products) & set(unpurchased)) == len(products)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        hits += len(holdout[customer].intersection(products))
        best_seller_hits += len(holdout[customer].intersection(unpurchased[:10]))
    if folder == sample_data:
        assert hits > 1.3 * best_seller_hits


def test_product_lines_are_predicted_for_every_product(spark, folder, sample_data):
    predictions = collect_rows(models.product_line_prediction(spark, folder))
    products = connect_duckdb(folder, "gold_dim_products").table("gold_dim_products")
    expected = products.select("product_key", "product_line").fetchall()
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert all(
        row[2] in PRODUCT_LINE_BY_CODE.values() and 0 <= row[3] <= 1
        for row in predictions
    )
    if folder == sample_data:
        labelled_rows = [row for row in predictions if row[1] != "n/a"]
        accuracy = np.mean(
            [label == predicted for _, label, predicted, _ in labelled_rows]
        )
        assert accuracy >= 0.65
        assert np.mean([row[3] for row in labelled_rows]) == pytest.approx(
            accuracy, abs=0.08
        )


def test_product_line_prediction_has_no_target_leakage(layers):
    versions_df = layers.silver(schemas.PRODUCTS)
    product_key = versions_df.agg(F.max("prd_key")).first()[0]
    predictions = []
    for label in ("Road", "Touring", "n/a"):
        relabelled_line = when(col("prd_key") == product_key, label).otherwise(
            col("prd_line")
        )
        predicted_df = predict_product_lines(
            versions_df.withColumn("prd_line", relabelled_line)
        )
        predictions.append(
            predicted_df.where(col("product_key") == product_key).first()
        )
    assert len({row.predicted_line for row in predictions}) == 1
    assert np.ptp([row.confidence for row in predictions]) < 1e-12


def test_flags_injected_anomalies_with_few_false_positives(layers):
    # Inject synthetic anomalies: a missing day, a duplicated day and a day priced in cents.
    missing_date = dt.date(2024, 6, 8)
    duplicated_date = dt.date(2023, 5, 20)
    mispriced_date = dt.date(2022, 7, 9)
    sales_df = layers.sales_lines()
    order_date = col("order_date")
    corrupted_df = (
        sales_df.where(order_date != missing_date)
        .union(sales_df.where(order_date == duplicated_date))
        .withColumn(
            "price", col("price") * when(order_date == mispriced_date, 100).otherwise(1)
        )
    )
    daily_df = flag_anomalous_days(corrupted_df, layers.dim_customers(), AS_OF)
    flags = dict(
        collect_rows(
            daily_df.where("country = 'United States'"), "order_date", "anomaly"
        )
    )
    assert [flags[missing_date], flags[duplicated_date], flags[mispriced_date]] == [
        "missing",
        "doubled",
        "corrupt",
    ]
    assert all(
        (flag == "misdated") != (2021 <= d.year <= 2024) for d, flag in flags.items()
    )
    other_flag_counts = Counter(
        collect_rows(
            daily_df.where(
                ~order_date.isin(missing_date, duplicated_date, mispriced_date)
            ),
            "anomaly",
        )
    )
    del other_flag_counts["misdated",]
    assert other_flag_counts[None,] > 0.99 * other_flag_counts.total()


def test_flags_trailing_outage_and_low_volume_country_duplicates_despite_spike(
    large_layers,
):
    # Inject synthetic anomalies: a three-week outage, a duplicated day and a date with half of all orders.
    outage_start = dt.date(2024, 12, 11)
    duplicated_date = dt.date(2023, 5, 20)
    spike_date = dt.date(2022, 3, 15)
    sales_df = large_layers.sales_lines()
    order_date = col("order_date")
    skewed_order_date = when(
        pmod(F.hash("order_number"), 100) < 52, spike_date
    ).otherwise(order_date)
    sales_df = sales_df.withColumn("order_date", skewed_order_date).where(
        order_date.between("2021-01-01", "2024-12-10")
    )
    corrupted_df = sales_df.union(sales_df.where(order_date == duplicated_date))
    daily_pdf = (
        flag_anomalous_days(corrupted_df, large_layers.dim_customers(), AS_OF)
        .toArrow()
        .to_pandas()
    )
    outage_pdf = daily_pdf[
        (daily_pdf.order_date >= outage_start) & (daily_pdf.country == "United States")
    ]
    assert list(outage_pdf.anomaly) == ["missing"] * 21
    duplicated_pdf = daily_pdf[
        (daily_pdf.order_date == duplicated_date) & (daily_pdf.line_count > 0)
    ]
    assert (
        set(duplicated_pdf.anomaly) == {"doubled"} and duplicated_pdf.orders.min() == 1
    )
    other_days_pdf = daily_pdf[
        (daily_pdf.order_date < outage_start)
        & ~daily_pdf.order_date.isin([duplicated_date, spike_date])
    ]
    assert other_days_pdf.anomaly.isna().mean() > 0.99


def test_alerts_report_affected_share_of_daily_orders(spark):
    first_date = dt.date(2025, 1, 1)
    second_date = dt.date(2025, 1, 2)
    rows = [
        (dt.date(2024, 5, 5), "A", "missing", 9.0, 0),
        (first_date, "A", "missing", 30.0, 2),
    ]
    rows += [
        (first_date, "B", "missing", 10.0, 0),
        (second_date, "A", "surge", 30.0, 99),
    ]
    rows += [(second_date, "B", "doubled", 10.0, 40)]
    columns = "order_date date, country string, anomaly string, expected_orders double"
    daily_df = make_df(spark, f"{columns}, line_count long", rows)
    assert sorted(collect_rows(build_extract_alerts(daily_df, since=first_date))) == [
        (first_date, "missing", 2, "A", 1.0, 2),
        (second_date, "doubled", 1, "B", 0.25, 40),
    ]


def test_anomaly_report_counts_every_line_with_order_date(spark, folder):
    expected_count = connect_duckdb(folder, "silver_sales").sql(
        "select count(sls_order_dt) from silver_sales"
    )
    assert collect_rows(
        models.daily_sales_anomalies(spark, folder).agg(F.sum("line_count"))
    ) == (expected_count.fetchall())
