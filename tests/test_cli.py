"""End-to-end tests for the command-line interface."""

import pytest

from smeltery import schemas
from smeltery.cli import CHECKS_FAILED, COMMAND_FAILED, main
from smeltery.jobs.registry import get_all_jobs
from tests.support import collect_rows, make_sales_row, write_delivery, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


def test_load_check_merge_and_report(spark, tmp_path, capsys):
    warehouse_dir, late_orders_path, output_dir = (
        str(tmp_path / name) for name in ("warehouse", "late.parquet", "output")
    )
    source_dir = write_delivery(
        tmp_path / "source",
        crm_cust_info=["1,CU1,Ari,Oz,M,F,2024-01-01"],
        crm_sales_details=["SO1,P1,1,20240110,20240111,20240120,30,2,15"],
    )
    assert main(["load", warehouse_dir, source_dir]) == 0
    assert main(["check", warehouse_dir]) == 0

    write_parquet(
        late_orders_path,
        schemas.BRONZE_SCHEMAS[schemas.SALES],
        [make_sales_row("SO2", day=20240201, quantity=0)],
    )
    assert main(["merge", warehouse_dir, "orders", late_orders_path]) == 0
    assert main(["check", warehouse_dir]) == CHECKS_FAILED

    capsys.readouterr()
    assert (
        main(["sql", warehouse_dir, "select max(order_number) from gold.fact_sales"])
        == 0
    )
    assert "SO2" in capsys.readouterr().out
    assert main(["gold", warehouse_dir]) == 0
    assert main(["unused", warehouse_dir]) == 0
    assert "gold/fact_sales/data" in capsys.readouterr().out

    assert (
        main(
            [
                "run",
                "customer_behavior",
                warehouse_dir,
                "--as-of=2024-02-11",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(output_dir), "orders", "days_since_last_order"
    ) == [(2, 10)]


def test_failed_load_is_reported_in_exit_code_and_audit_log(tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["init", warehouse_dir]) == 0
    assert (
        main(["bronze", warehouse_dir, str(tmp_path / "none"), "--reject-limit=none"])
        == COMMAND_FAILED
    )
    assert main(["run", "sales_cube", warehouse_dir]) == COMMAND_FAILED
    assert "gold/dim_customers" in capsys.readouterr().err
    assert main(["audit", warehouse_dir]) == 0
    assert "PATH_NOT_FOUND" in capsys.readouterr().out


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == get_all_jobs().keys()
