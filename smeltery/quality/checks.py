"""Data quality checks and value profiles to run after a silver load."""

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from smeltery.functions.numbers import total
from smeltery.operators import checks
from smeltery.operators.shaping import (
    add_label_columns,
    create_literal_df,
    union_by_name,
)
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    INT,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TEXT,
    build_schema,
)
from smeltery.warehouse.layers import Layers
from smeltery.warehouse.silver import SALES_MEASURE_COLUMNS

# Inclusive bounds for plausible values.
DUE_DATE_RANGE = (19000101, 20500101)
EARLIEST_BIRTH_DATE = dt.date(1916, 2, 10)

SALES_DATE_ORDER = ("sls_order_dt", ("sls_ship_dt", "sls_due_dt"))

# Silver columns to profile for manual review.
PROFILES = {
    "profile_marital_status": (CUSTOMERS, "cst_marital_status"),
    "profile_product_lines": (PRODUCTS, "prd_line"),
    "profile_genders": (DEMOGRAPHICS, "gen"),
    "profile_countries": (LOCATIONS, "cntry"),
    "profile_maintenance": (CATEGORIES, "maintenance"),
}


@dataclass(frozen=True)
class Check:
    """A data quality rule for one table. `find` returns its violations.

    The other fields allow violations to be counted in a scan shared with other checks. `guilt` is
    a row's violation weight: 1 if it violates the rule on its own, and 0.5 if it does so only
    together with another row. Rows with equal `distinct` columns count as one violation.
    """

    table: str
    find: Callable[[DataFrame], DataFrame]
    guilt: Column
    distinct: Sequence[str] = ()
    on_bronze: bool = False

    def source(self, layers: Layers) -> DataFrame:
        """Return the bronze or silver table to check."""
        return (
            layers.bronze(self.table) if self.on_bronze else layers.silver(self.table)
        )

    def run(self, layers: Layers) -> DataFrame:
        """Return the violations, or an empty DataFrame if the check passes."""
        return self.find(self.source(layers))


def build_warehouse_checks(as_of: dt.date) -> dict[str, Check]:
    """Return all checks by name. Register a check here to include it in the quality report."""
    birth_date_args = ("bdate", EARLIEST_BIRTH_DATE, as_of)
    due_date_args = ("sls_due_dt", *DUE_DATE_RANGE)
    return {
        "check_customer_keys": _make_uniqueness_check(CUSTOMERS, "cst_id"),
        "check_customer_key_spaces": _make_whitespace_check(
            CUSTOMERS, ["cst_key"], shown="cst_key"
        ),
        "check_product_keys": _make_uniqueness_check(PRODUCTS, "prd_id"),
        "check_product_name_spaces": _make_whitespace_check(
            PRODUCTS, ["prd_nm"], shown="prd_nm"
        ),
        "check_product_costs": Check(
            PRODUCTS,
            lambda df: checks.find_null_or_negative_rows(
                df.select("prd_cost"), "prd_cost"
            ),
            checks.is_null_or_negative("prd_cost"),
        ),
        "check_product_date_order": _make_date_order_check(
            PRODUCTS, "prd_start_dt", ["prd_end_dt"]
        ),
        "check_raw_due_dates": Check(
            SALES,
            lambda df: checks.find_invalid_int_dates(df, *due_date_args).toDF(
                "sls_due_date"
            ),
            checks.is_out_of_range(*due_date_args),
            on_bronze=True,
        ),
        "check_sales_date_order": _make_date_order_check(SALES, *SALES_DATE_ORDER),
        "check_sales_measures": Check(
            SALES,
            lambda df: checks.find_measure_violations(df, *SALES_MEASURE_COLUMNS),
            checks.has_invalid_measures(*SALES_MEASURE_COLUMNS),
            distinct=SALES_MEASURE_COLUMNS,
        ),
        "check_birth_dates": Check(
            DEMOGRAPHICS,
            lambda df: checks.find_out_of_range_values(df, *birth_date_args),
            checks.is_out_of_range(*birth_date_args),
            distinct=["bdate"],
        ),
        "check_category_spaces": _make_whitespace_check(
            CATEGORIES, ["cat", "subcat", "maintenance"]
        ),
    }


def summarize_checks(layers: Layers, as_of: dt.date) -> DataFrame:
    """Return one row per check with its violation count and whether it passed.

    Each table is scanned once, and the counts for all checks share two shuffles.
    """
    all_checks = build_warehouse_checks(as_of)
    checks_by_source = defaultdict(dict)
    for check_id, check in enumerate(all_checks.values()):
        checks_by_source[check.table, check.on_bronze][check_id] = check
    violations = (
        union_by_name(
            _find_candidate_violations(layers, group)
            for group in checks_by_source.values()
        )
        .groupBy("number", "offence")
        .agg(expr("sum(guilt) as guilt"), expr("count(*) as rows"))
        .filter("guilt >= 1")
        .selectExpr("number", "if(offence is null, rows, 1) as violations")
    )
    metadata_rows = [
        (i, name, check.table) for i, (name, check) in enumerate(all_checks.items())
    ]
    schema = build_schema(number=INT, check_name=TEXT, table_name=TEXT)
    metadata_aggs = (F.max(name).alias(name) for name in schema.names[1:])
    return (
        union_by_name(
            [
                violations,
                create_literal_df(violations.sparkSession, metadata_rows, schema),
            ]
        )
        .groupBy("number")
        .agg(*metadata_aggs, total("violations").alias("violations"))
        .selectExpr("* except (number)", "violations = 0 as passed")
    )


def summarize_profiles(layers: Layers) -> DataFrame:
    """Return the silver `row_count` for each profile and distinct `value`."""

    def select_profile_values(name: str) -> DataFrame:
        table, column = PROFILES[name]
        values = layers.silver(table).select(col(column).alias("value"))
        return add_label_columns(values, check_name=name, table_name=table)

    values = union_by_name(map(select_profile_values, PROFILES))
    return values.groupBy(*values.columns).agg(count("*").alias("row_count"))


def _find_candidate_violations(
    layers: Layers, checks_by_id: Mapping[int, Check]
) -> DataFrame:
    """Return one row per check and source row with a positive violation weight.

    All checks must share the same source table.
    """
    source = next(iter(checks_by_id.values())).source(layers)
    weighted = source.withColumns(
        {f"guilt_{i}": c.guilt.cast("double") for i, c in checks_by_id.items()}
    )

    def build_violation_expr(check_id: int, check: Check) -> str:
        dedup_key = f"array({', '.join(check.distinct)})" if check.distinct else "null"
        fields = f"{check_id} number, cast({dedup_key} as array<string>) offence, guilt_{check_id} guilt"
        return f"if(guilt_{check_id} > 0, struct({fields}), null)"

    violation_exprs = ", ".join(starmap(build_violation_expr, checks_by_id.items()))
    return weighted.selectExpr(f"inline(array({violation_exprs}))").filter("guilt > 0")


def _make_uniqueness_check(table: str, key: str) -> Check:
    weight = when(col(key).isNull(), 1).otherwise(0.5)
    return Check(
        table, lambda df: checks.find_key_violations(df, [key]), weight, distinct=[key]
    )


def _make_whitespace_check(
    table: str, columns: Sequence[str], shown: str = "*"
) -> Check:
    is_violation = checks.has_untrimmed_spaces(columns)
    return Check(
        table,
        lambda df: checks.find_untrimmed_rows(df.select(shown), columns),
        is_violation,
    )


def _make_date_order_check(
    table: str, start_column: str, end_columns: Sequence[str]
) -> Check:
    is_violation = checks.is_out_of_order(start_column, end_columns)
    return Check(
        table,
        lambda df: checks.find_out_of_order_rows(df, start_column, end_columns),
        is_violation,
    )
