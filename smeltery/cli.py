"""Load, check and query a sales warehouse from the command line."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from smeltery import schemas
from smeltery.jobs.registry import get_all_jobs
from smeltery.plans.bronze import DEFAULT_REJECT_LIMIT, load_bronze
from smeltery.plans.full_load import load_warehouse
from smeltery.plans.gold import load_gold
from smeltery.plans.incremental_load import apply_deliveries
from smeltery.plans.merges import (
    merge_customers,
    merge_facts,
    merge_orders,
    merge_products,
)
from smeltery.plans.review import review_quality
from smeltery.plans.runner import LoadFailedError, utc_now
from smeltery.plans.silver import load_silver
from smeltery.session import build_session
from smeltery.sources.table import TableNotFoundError
from smeltery.warehouse.store import Warehouse

COMMAND_FAILED, CHECKS_FAILED = 1, 3
_MAX_REVIEW_ROWS_SHOWN = 500

_MERGES = {
    "customers": (merge_customers, schemas.CUSTOMERS),
    "products": (merge_products, schemas.PRODUCTS),
    "orders": (merge_orders, schemas.SALES),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    try:
        return args.action(args) or 0
    except (LoadFailedError, TableNotFoundError) as error:
        print(f"smeltery: {error}", file=sys.stderr)
        return COMMAND_FAILED


def _cmd_init(args: argparse.Namespace) -> None:
    """Create the layers and their empty tables."""
    _warehouse(args).initialize(args.replace)


def _cmd_load(args: argparse.Namespace) -> None:
    """Run a full load from CSV extracts: bronze, silver, quality checks and gold."""
    load_warehouse(
        _warehouse(args), args.source, _as_of(args), utc_now(), args.reject_limit
    )


def _cmd_bronze(args: argparse.Namespace) -> None:
    """Reload the bronze tables from CSV extracts."""
    load_bronze(_warehouse(args), args.source, args.reject_limit, resume=args.resume)


def _cmd_silver(args: argparse.Namespace) -> None:
    """Rebuild the silver tables from bronze."""
    load_silver(_warehouse(args), _as_of(args), utc_now(), resume=args.resume)


def _cmd_gold(args: argparse.Namespace) -> None:
    """Rebuild and verify the star schema from silver."""
    load_gold(_warehouse(args))


def _merge(args: argparse.Namespace) -> None:
    """Merge an incremental batch (Parquet with the bronze schema) into the warehouse."""
    warehouse, (merge_fn, table) = _warehouse(args), _MERGES[args.kind]
    batch_df = warehouse.spark.read.schema(schemas.BRONZE_SCHEMAS[table]).parquet(
        args.delivery
    )
    merge_fn(warehouse, batch_df, utc_now())
    if table == schemas.SALES and warehouse.gold(schemas.FACT_SALES).exists():
        merge_facts(warehouse, batch_df)


def _cmd_update(args: argparse.Namespace) -> None:
    """Apply incremental Parquet batches of customers, products and orders to silver and gold."""
    warehouse = _warehouse(args)
    batches = (
        warehouse.spark.read.schema(schemas.BRONZE_SCHEMAS[table]).parquet(
            getattr(args, kind)
        )
        for kind, (_, table) in _MERGES.items()
    )
    apply_deliveries(warehouse, *batches, utc_now())


def _cmd_check(args: argparse.Namespace) -> int:
    """Run, store and show all checks and profiles; the exit status is 3 if a check fails."""
    review_df = review_quality(_warehouse(args), _as_of(args))
    review_df.orderBy("kind", "check_name", "value").show(
        _MAX_REVIEW_ROWS_SHOWN, truncate=False
    )
    return 0 if review_df.filter("not passed").isEmpty() else CHECKS_FAILED


def _audit(args: argparse.Namespace) -> None:
    """Show the latest entries of the audit log."""
    audit_df = _warehouse(args).audit.read()
    audit_df.orderBy("run_no", "step_no", ascending=False).show(args.rows, truncate=80)


def _cmd_sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over tables such as silver.crm_cust_info."""
    warehouse = _warehouse(args)
    warehouse.register_views(keep_current=False)
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)


def _cmd_unused(args: argparse.Namespace) -> None:
    """List data folders that are no longer referenced by any table."""
    for folder in _warehouse(args).unused_folders():
        print(folder)


def _cmd_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(args: argparse.Namespace) -> None:
    """Run a built-in job on a warehouse or a snapshot folder."""
    job = get_all_jobs()[args.job]
    if args.as_of and "as_of" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} takes no --as-of date")
    result = job(
        _get_or_create_session(args),
        args.location,
        **({"as_of": args.as_of} if args.as_of else {}),
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "warehouse": {"help": "root folder of the warehouse"},
        "source": {"help": "folder that holds source_crm/ and source_erp/"},
        "kind": {"choices": _MERGES},
        **dict.fromkeys(["delivery", *_MERGES], {"help": "Parquet file or folder"}),
        "query": {},
        "job": {"choices": get_all_jobs(), "metavar": "job"},
        "location": {"help": "warehouse root or snapshot folder"},
        "--as-of": {"type": dt.date.fromisoformat, "help": "the day to take for today"},
        "--reject-limit": {
            "type": _parse_limit,
            "default": DEFAULT_REJECT_LIMIT,
            "help": "bad lines allowed per file, or 'none' (default: %(default)s)",
        },
        "--replace": {"action": "store_true", "help": "discard the existing tables"},
        "--resume": {
            "action": "store_true",
            "help": "go on from where the last load stopped",
        },
        "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
        "--output": {
            "help": "write all rows to this new Parquet folder, and show none"
        },
    }
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not run by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *arg_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])

    add_command("init", _cmd_init, "warehouse", "--replace")
    add_command("load", _cmd_load, "warehouse", "source", "--as-of", "--reject-limit")
    add_command(
        "bronze", _cmd_bronze, "warehouse", "source", "--reject-limit", "--resume"
    )
    add_command("silver", _cmd_silver, "warehouse", "--as-of", "--resume")
    add_command("gold", _cmd_gold, "warehouse")
    add_command("merge", _merge, "warehouse", "kind", "delivery")
    add_command("update", _cmd_update, "warehouse", *_MERGES)
    add_command("check", _cmd_check, "warehouse", "--as-of")
    add_command("audit", _audit, "warehouse", "--rows")
    add_command("sql", _cmd_sql, "warehouse", "query", "--rows")
    add_command("unused", _cmd_unused, "warehouse")
    add_command("jobs", _cmd_jobs)
    add_command("run", _cmd_run, "job", "location", "--as-of", "--rows", "--output")
    return parser


def _parse_limit(text: str) -> int | None:
    return None if text == "none" else int(text)


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_or_create_session(args), args.warehouse)


def _as_of(args: argparse.Namespace) -> dt.date:
    return args.as_of or utc_now().date()
