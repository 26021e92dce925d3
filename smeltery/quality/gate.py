"""Quality gate that publishes only valid sales lines, for consumers that cannot handle invalid data."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructField, StructType

from smeltery.functions.dates import month_start
from smeltery.functions.logic import any_of
from smeltery.operators import checks
from smeltery.operators.shaping import add_load_timestamp
from smeltery.quality.checks import DUE_DATE_RANGE, SALES_DATE_ORDER
from smeltery.schemas import BOOLEAN, SALES, SILVER_SCHEMAS
from smeltery.sources.table import Table, stage_split
from smeltery.warehouse.silver import SALES_MEASURE_COLUMNS, clean_sales
from smeltery.warehouse.store import Warehouse

VIOLATION_FLAGS = ("bad_due_date", "bad_date_order", "bad_measures")

_FLAGGED_SCHEMA = StructType(
    [*SILVER_SCHEMAS[SALES], *(StructField(name, BOOLEAN) for name in VIOLATION_FLAGS)]
)


def flag_sales(bronze: DataFrame) -> DataFrame:
    """Clean raw sales lines and add a non-null boolean column for each of `VIOLATION_FLAGS`."""
    bad_due_date = checks.is_out_of_range("sls_due_dt", *DUE_DATE_RANGE)
    return clean_sales(bronze.withColumn("bad_due_date", bad_due_date)).withColumns(
        {
            "bad_date_order": checks.is_out_of_order(*SALES_DATE_ORDER),
            "bad_measures": checks.has_invalid_measures(*SALES_MEASURE_COLUMNS),
        }
    )


def count_monthly_violations(flagged: DataFrame) -> DataFrame:
    """Return the line count, count per violation and share of invalid lines by order month."""
    counts = flagged.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        count("*").alias("line_count"),
        *(count_if(flag).alias(f"{flag}_lines") for flag in VIOLATION_FLAGS),
        count_if(_has_violation()).alias("faulty_lines"),
    )
    return counts.withColumn("fault_rate", col("faulty_lines") / col("line_count"))


def published_sales(warehouse: Warehouse) -> Table:
    """Return the table of sales lines that passed the quality gate."""
    return warehouse.table("silver", "published_sales", SILVER_SCHEMAS[SALES])


def get_quarantined_sales_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected sales lines and their violation flags."""
    return warehouse.table("quarantine", "faulty_sales", _FLAGGED_SCHEMA)


def apply_sales_quality_gate(warehouse: Warehouse, loaded_at: dt.datetime) -> None:
    """Overwrite the published and quarantine tables from bronze.

    Both are written in a single pass, so each line ends up in exactly one of them.
    """
    flagged = add_load_timestamp(flag_sales(warehouse.bronze(SALES).read()), loaded_at)
    published_table = published_sales(warehouse)
    staged_valid, staged_invalid = stage_split(
        flagged, _has_violation(), published_table.new_folder()
    )
    get_quarantined_sales_table(warehouse).publish(staged_invalid)
    published_table.publish(staged_valid)


def _has_violation() -> Column:
    return any_of(map(col, VIOLATION_FLAGS))
