"""Tests for data quality jobs on small datasets with manually computed expected results."""

import datetime as dt
from collections import Counter

from smeltery import schemas
from smeltery.jobs.settings import FIRST_LOAD
from smeltery.jobs.workspace import create_bronze_warehouse, get_layers
from smeltery.quality import gate, identity, key_repairs, sales_faults
from smeltery.warehouse.gold import sales_lines
from smeltery.warehouse.silver import clean_sales
from tests.support import collect_multiset, make_df, collect_rows, make_sales_row

CUSTOMER_SCHEMA = (
    "customer_id bigint, customer_number string, first_name string, last_name string"
)
BIRTH_DATE = dt.date(1990, 5, 5)


def silver_sales(spark, rows):
    return clean_sales(make_df(spark, schemas.BRONZE_SCHEMAS[schemas.SALES], rows))


def test_quality_gate_routes_each_row_to_exactly_one_table(spark, hostile_data):
    warehouse = create_bronze_warehouse(spark, hostile_data, [schemas.SALES])
    for _ in range(2):
        gate.apply_sales_quality_gate(warehouse, FIRST_LOAD)
    published_df = gate.published_sales(warehouse).read()
    quarantined_rows = collect_multiset(
        gate.get_quarantined_sales_table(warehouse).read(), *published_df.columns
    )
    assert collect_multiset(published_df) + quarantined_rows == collect_multiset(
        get_layers(spark, hostile_data).silver(schemas.SALES)
    )
    assert not published_df.isEmpty()
    assert published_df.filter(
        "(sls_sales = sls_quantity * sls_price) is not true"
    ).isEmpty()


def test_large_orders_are_flagged_only_when_inconsistent(spark):
    valid_rows = [make_sales_row("sound", product=f"P{i}") for i in range(300)]
    rows_with_duplicate = [
        make_sales_row("repeated", product=f"P{i % 299}") for i in range(300)
    ]
    duplicates_after_cleaning = [
        make_sales_row("repaired", amount=None),
        make_sales_row("repaired", amount=7),
    ]
    multi_customer_rows = [
        make_sales_row("shared", customer=customer_id) for customer_id in (1, 2, None)
    ]
    sales_df = silver_sales(
        spark,
        valid_rows
        + rows_with_duplicate
        + duplicates_after_cleaning
        + multi_customer_rows,
    )
    assert sorted(collect_rows(sales_faults.find_inconsistent_orders(sales_df))) == [
        ("repaired", 2, 1, 1, 1),
        ("repeated", 300, 1, 1, 1),
        ("shared", 3, 2, 1, 0),
    ]


def test_prices_at_exactly_three_times_or_one_third_of_median_are_not_outliers(spark):
    sales_df = silver_sales(
        spark, [make_sales_row(price=price) for price in (9, 10, 29, 31, 90, 91)]
    )
    outliers = collect_multiset(
        sales_faults.find_price_outliers(sales_df), "sls_price", "median_price"
    )
    assert outliers == Counter([(9, 30.0), (91, 30.0)])


def test_identity_resolution_is_transitive_across_both_match_rules(spark):
    # Synthetic customers: 4 and 2 match on customer number, 2 and 3 on name and birth date,
    # and 3 and 1 on customer number.
    customer_rows = [
        (4, " CU1", "Ari", "Oz", None),
        (2, "CU1", "Bo", "Ek", BIRTH_DATE),
        (3, "CU2", "BO", "ek", BIRTH_DATE),
        (1, "CU2", None, None, BIRTH_DATE),
        (5, "cu1", "", "Oz", BIRTH_DATE),
        (6, " ", "", "Oz", BIRTH_DATE),
        (7, "", "Ari", "Oz", None),
    ]
    actual_df = identity.resolve_identities(
        make_df(spark, f"{CUSTOMER_SCHEMA}, birth_date date", customer_rows)
    )
    expected = [(n, 1, 4) for n in (1, 2, 3, 4)] + [(n, n, 1) for n in (5, 6, 7)]
    assert sorted(collect_rows(actual_df)) == expected


def test_suggests_corrections_only_for_unmatched_keys_with_similar_known_key(spark):
    sales_rows = [
        make_sales_row(product=key)
        for key in ("AB-1", " ab1", " ab1", "AB-2", "-", None)
    ]
    known_keys_df = make_df(spark, "product_key string", zip(["AB-1", "A-B-1", ""]))
    suggestions_df = key_repairs.find_misspelled_product_keys(
        sales_lines(silver_sales(spark, sales_rows)), known_keys_df
    )
    assert collect_rows(suggestions_df) == [(" ab1", 2, 20, "A-B-1", 2)]
