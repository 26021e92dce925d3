"""Check that approximate aggregates stay within their stated error bounds."""

import bisect
from collections import Counter

import pytest

from smeltery.jobs import reports
from smeltery.reports.estimates import find_frequent_values
from tests.support import connect_duckdb, collect_rows


@pytest.fixture(params=["sample_data", "hostile_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers(spark, folder):
    exact = connect_duckdb(folder, "silver_sales", "gold_dim_products").sql(
        """select coalesce(category, 'n/a'), period, count(*), count(distinct sls_cust_id)
        from silver_sales left join gold_dim_products on product_key = sls_prd_key,
            unnest([strftime(sls_order_dt, '%Y-%m'), strftime(sls_order_dt, '%Y'), 'all']) p(period)
        where sls_cust_id is not null and sls_order_dt is not null
        group by all"""
    )
    expected = sorted(exact.fetchall())
    actual = sorted(collect_rows(reports.approx_distinct_buyers(spark, folder)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_approx_order_value_quantiles(spark, folder):
    exact = connect_duckdb(folder, "silver_sales").sql(
        """select order_year, list(amount order by amount)
        from (
            select year(min(sls_order_dt)) as order_year, coalesce(sum(sls_sales), 0) as amount
            from silver_sales where sls_ord_num is not null group by sls_ord_num)
        group by order_year"""
    )
    amounts_by_year = dict(exact.fetchall())
    actual = collect_rows(reports.approx_order_value_quantiles(spark, folder))
    assert len(actual) == len({row[:2] for row in actual}) == 5 * len(amounts_by_year)
    for year, percentile, order_count, value in actual:
        min_rank = bisect.bisect_left(amounts_by_year[year], value) + 1
        max_rank = bisect.bisect_right(amounts_by_year[year], value)
        tolerance = 0.001 * order_count + 1
        assert order_count == len(amounts_by_year[year])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def test_approx_heavy_keys(spark, folder):
    keys = connect_duckdb(folder).sql(
        "select sls_cust_id::text, sls_prd_key from crm_sales_details"
    )
    raw_rows = keys.fetchall()
    exact_counts = Counter(
        (column, value)
        for row in raw_rows
        for column, value in zip(("sls_cust_id", "sls_prd_key"), row)
        if value is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_heavy_keys(spark, folder))
    }
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count > 0.005 * len(raw_rows)
    }
    for key, (count, total_lines) in actual.items():
        assert total_lines == len(raw_rows)
        assert exact_counts[key] >= 0.004 * len(raw_rows)
        assert abs(count - exact_counts[key]) <= 0.001 * len(raw_rows)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "case when id < 5001 then -1 when id < 9000 then -2 when id % 3 > 0 then id end as key"
    df = spark.range(1_000_000, numPartitions=5).selectExpr(key_expr)
    ((_, value, count, _),) = collect_rows(find_frequent_values(df, ["key"]))
    assert value == "-1"
    assert abs(count - 5001) <= 1000
