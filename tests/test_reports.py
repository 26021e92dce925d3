"""Tests for reports and reconciliations on small synthetic data with manually computed results."""

import datetime as dt
from collections import Counter

import pytest

from smeltery.jobs.registry import get_all_jobs
from tests.support import collect_multiset, make_sales_row, write_snapshot

JAN, FEB, MAY, NEXT_JAN = (
    dt.date(2024 + m // 12, m % 12 + 1, 1) for m in (0, 1, 4, 12)
)
START = dt.datetime(2023, 1, 1)


def make_customer_row(customer_id, customer_number, gender="F", first_name="Ari"):
    return (customer_id, customer_number, first_name, "Oz", "S", gender, JAN)


TABLES = {
    "crm_cust_info": [
        make_customer_row(1, "CU1"),
        make_customer_row(2, "CU2"),
        make_customer_row(3, "cu3"),
        make_customer_row(None, "CU4"),
    ],
    "crm_cust_next": [
        make_customer_row(1, "CU1", "f", " Ari "),
        make_customer_row(2, "CU9", "M"),
        make_customer_row(5, "CU5"),
    ],
    "crm_prd_info": [
        (1, "AA-B1-P1", "Frame", 4, "R", START, None),
        (2, "AA-B1-P1", "Frame", 6, "R", dt.datetime(2024, 2, 1), None),
        (3, "AA-B1-P2", "Fork", None, "R", START, None),
        (4, "AA-B1-P3", "Bell", 1, "X", START, None),
    ],
    # Customer 1 has orders in January, February and May.
    # Customer 9 and product P9 have no matching dimension rows.
    "crm_sales_details": [
        make_sales_row("SO1", "P1", 1, 20240110),
        make_sales_row("SO1", "P1", 1, 20240110),
        make_sales_row("SO2", "P1", 1, 20240206, amount=None, quantity=2),
        make_sales_row(None, "P2", 1, 20240520, amount=30, price=30),
        make_sales_row("SO3", "P2", 9, 20240520, amount=40, price=40),
        make_sales_row("SO4", "P9", 2, 0, amount=5, price=5),
        make_sales_row("SO5", "P1", 2, 20250103, amount=30, quantity=2, price=15),
        make_sales_row(
            "SO5", None, 2, 20250103, amount=None, quantity=None, price=None
        ),
    ],
    "erp_cust_az12": [
        ("NASCU1", None, "Male"),
        ("NASCU2", dt.date(2030, 1, 1), "F"),
        ("CU3", None, "F"),
    ],
    "erp_loc_a101": [("CU-1", "DE"), ("CU-2", "U.S."), ("CU-2", None)],
    "erp_px_cat_g1v2": [("AA_B1", "Cycles", "Parts", "No")],
}

EXPECTED = {
    "customer_behavior": [
        (1, 2, 5, 70, dt.date(2024, 1, 10), dt.date(2024, 5, 20), 226),
        (2, 2, 3, 35, dt.date(2025, 1, 3), dt.date(2025, 1, 3), -2),
        (3, 0, 0, 0, None, None, None),
    ],
    "product_performance": [
        ("P1", "Frame", "Cycles", 6, 70, 2, 1),
        ("P2", "Fork", "Cycles", 2, 70, 1, 1),
        ("P3", "Bell", "Cycles", 0, 0, 0, 2),
    ],
    "sales_trends": [
        (JAN, 1, 2, 20, 20, None),
        (FEB, 1, 2, 20, 40, 0),
        (MAY, 1, 2, 70, 110, 50),
        (NEXT_JAN, 1, 2, 30, 140, -40),
    ],
    "sales_year_over_year": [
        ("Cycles", JAN, 20, 20, None, None),
        ("Cycles", FEB, 20, 40, None, None),
        ("Cycles", MAY, 70, 110, None, None),
        ("Cycles", NEXT_JAN, 30, 30, 20, 0.5),
        ("n/a", NEXT_JAN, 0, 0, None, None),
    ],
    "sales_revenue_bridge": [
        ("Cycles", 2025, 110, 0, 70, -20, 10, 0, 30),
        ("n/a", 2025, 0, 0, 0, 0, 0, 0, 0),
    ],
    "customer_monthly_flow": [
        (JAN, 1, 1, 0, 0, 0),
        (FEB, 1, 0, 1, 0, 1),
        (MAY, 2, 1, 0, 1, 2),
        (NEXT_JAN, 1, 1, 0, 0, 1),
    ],
    "customer_cohort_retention": [
        (JAN, 0, 1, 1, 1.0, 20),
        (JAN, 1, 1, 1, 1.0, 20),
        (JAN, 4, 1, 1, 1.0, 30),
        (MAY, 0, 1, 1, 1.0, 40),
        (NEXT_JAN, 0, 1, 1, 1.0, 30),
    ],
    "customer_order_gaps": [(1, 3, 65.5, 104, 2)],
    "customer_rfm_scores": [(1, 226, 2, 70, 1, 3, 3), (9, 226, 1, 40, 1, 1, 1)],
    "product_abc_classes": [("P1", 70, 1, 0.5, "A"), ("P2", 70, 2, 1.0, "A")],
    "product_margin": [
        ("P1", 2024, 3, 0, 40, 20, 20, 0.5),
        ("P1", 2025, 1, 0, 30, 12, 18, 0.6),
        ("P2", 2024, 2, 0, 70, 0, 70, 1.0),
    ],
    "product_rolling_revenue": [
        ("P1", dt.date(2024, 1, 10), 20, 20, 20),
        ("P1", dt.date(2024, 2, 6), 20, 20, 40),
        ("P1", dt.date(2025, 1, 3), 30, 30, 30),
        ("P2", dt.date(2024, 5, 20), 70, 70, 70),
    ],
    "sales_layer_reconciliation": [
        (JAN, 2, 20, 20, 0, 2, 20),
        (FEB, 1, 0, 20, 1, 1, 20),
        (MAY, 2, 70, 70, 0, 1, 30),
        (NEXT_JAN, 2, 30, 30, 0, 1, 30),
        (None, 1, 5, 5, 0, 0, 0),
    ],
    "crm_erp_reconciliation": [
        ("CU1", 1, 1, 1, True),
        ("CU2", 1, 1, 2, False),
        ("cu3", 1, 0, 0, False),
        ("CU3", 0, 1, 0, False),
    ],
    "customer_snapshot_diff": [
        (2, "changed", "cst_key,cst_gndr"),
        (3, "removed", None),
        (5, "added", None),
    ],
    "customer_number_repairs": [("erp_cust_az12", "cu3", 1, "CU3", 1)],
    "rule_normalize_synonyms": [
        ("cntry", "DE", "Germany", 1, True),
        ("cntry", "U.S.", "U.S.", 1, False),
        ("cntry", None, "n/a", 1, True),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    snapshot_dir = write_snapshot(tmp_path_factory.mktemp("by_hand"), **TABLES)
    return lambda job_name: get_all_jobs()[job_name](spark, snapshot_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(run, name):
    assert collect_multiset(run(name)) == Counter(EXPECTED[name])


def test_cleansing_rule_counts_report_affected_rows(run):
    rule_counts = collect_multiset(
        run("cleansing_rule_counts").filter("row_count > 0"), "rule", "row_count"
    )
    single_row_rules = (
        """null_id cost_filled line_unknown end_changed date_nulled amount_changed
        future_birth_date country_unknown""".split()
    )
    assert set(rule_counts) == {
        ("prefix_removed", 2),
        *((rule, 1) for rule in single_row_rules),
    }


def test_column_profile(run):
    assert set(
        collect_multiset(
            run("bronze_column_profile").filter("column_name in ('cntry', 'prd_cost')")
        )
    ) == {
        ("erp_loc_a101", "cntry", 3, 1, 2, 0, 0, 0, 4),
        ("crm_prd_info", "prd_cost", 4, 1, 3, None, None, None, None),
    }


def test_date_dimension_covers_full_years_with_iso_weeks(run):
    date_rows = sorted(collect_multiset(run("gold_dim_dates")).elements())
    assert len(date_rows) == 366 + 365
    assert date_rows[363:365] == [
        (dt.date(2024, 12, 29), 2024, 4, 12, 29, 2024, 52, 7, True),
        (dt.date(2024, 12, 30), 2024, 4, 12, 30, 2025, 1, 1, False),
    ]
