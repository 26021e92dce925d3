"""Full data quality review of a loaded warehouse, with results stored for investigation."""

import datetime as dt

from pyspark.sql import DataFrame

from smeltery.operators.shaping import (
    add_label_columns,
    create_literal_df,
    union_by_name,
)
from smeltery.plans.runner import LoadCounts, refresh_table, run_layer
from smeltery.quality.checks import summarize_profiles, build_warehouse_checks
from smeltery.schemas import BIGINT, BOOLEAN, TEXT, build_schema
from smeltery.warehouse.layers import StoredLayers
from smeltery.warehouse.store import Warehouse

QUALITY_REVIEW = "quality_review"

_REVIEW_SCHEMA = build_schema(
    kind=TEXT,
    check_name=TEXT,
    table_name=TEXT,
    value=TEXT,
    row_count=BIGINT,
    passed=BOOLEAN,
)


def review_quality(warehouse: Warehouse, as_of: dt.date) -> DataFrame:
    """Run all checks and profiles, write the summary to `reports/quality_review` and return it.

    The summary has one row of kind 'check' per check and one of kind 'profile' per profiled value.
    All rows that violate a check are written to `reports/<check_name>` and counted during the
    write. A failed check does not stop the others.
    """
    layers = StoredLayers(warehouse)
    checks = build_warehouse_checks(as_of)
    check_results = []
    summary_table = warehouse.table("reports", QUALITY_REVIEW, _REVIEW_SCHEMA)

    def load_report(name: str) -> LoadCounts:
        if name == QUALITY_REVIEW:
            profiles_df = add_label_columns(summarize_profiles(layers), kind="profile")
            results_df = create_literal_df(
                warehouse.spark, check_results, _REVIEW_SCHEMA
            )
            return refresh_table(
                summary_table, union_by_name([results_df, profiles_df])
            )
        violations = checks[name].run(layers)
        counts = refresh_table(
            warehouse.table("reports", name, violations.schema), violations
        )
        violation_count = counts.rows_written
        check_results.append(
            (
                "check",
                name,
                checks[name].table,
                None,
                violation_count,
                violation_count == 0,
            )
        )
        return counts

    run_layer(warehouse.audit, "reports", [*checks, QUALITY_REVIEW], load_report)
    return summary_table.read()
