"""Value-level tests for the cleansing rules, using synthetic dirty data."""

import datetime as dt

import pytest

from smeltery import schemas
from smeltery.operators import cleansing
from smeltery.operators.shaping import conform_to_schema, add_load_timestamp
from smeltery.session import session_settings
from smeltery.warehouse import silver
from tests.support import collect_multiset, make_df, collect_rows, make_sales_row

parse_date = dt.date.fromisoformat
parse_datetime = dt.datetime.fromisoformat
TODAY = parse_date("2025-01-01")


def bronze(spark, table, rows):
    return make_df(spark, schemas.BRONZE_SCHEMAS[table], rows)


def test_clean_customers_takes_all_fields_from_latest_record(spark):
    records = [
        (1, "K1", "Old", "Oz", "S", "F", parse_date("2024-01-01")),
        (1, " K1", " Ari ", None, " m ", "f", parse_date("2024-02-01")),
        (1, "K1", "Undated", "Oz", "S", "F", None),
        (2, "K2", "\tBo\xa0", "", None, "Male", None),
        (3, "K3", "Cy", "Oz", "M", "M", parse_date("2024-03-01")),
        (3, "K3", "Bo", "Oz", "s", "M\r", parse_date("2024-03-01")),
        (3, None, "Al", "Oz", "M", "M", parse_date("2024-03-01")),
        (None, "K4", "Di", "Oz", "M", "F", parse_date("2024-04-01")),
    ]
    assert sorted(
        collect_rows(silver.clean_customers(bronze(spark, schemas.CUSTOMERS, records)))
    ) == [
        (1, " K1", "Ari", None, "Married", "Female", parse_date("2024-02-01")),
        (2, "K2", "\tBo\xa0", "", "n/a", "n/a", None),
        (3, "K3", "Bo", "Oz", "Single", "n/a", parse_date("2024-03-01")),
    ]


def test_product_versions_are_end_dated_per_full_key(spark):
    versions = [
        (
            1,
            "AA-BB-X-1",
            " a",
            None,
            "m ",
            parse_datetime("2023-01-01"),
            parse_datetime("1990-01-01"),
        ),
        (
            2,
            "AA-BB-X-1",
            "b",
            12,
            "R",
            parse_datetime("2024-03-01"),
            parse_datetime("1990-01-01"),
        ),
        (3, "CC-DD-X-1", "c", -5, "S", parse_datetime("2023-06-01"), None),
        (4, "AA-BB-Y", "d", 1, "T", parse_datetime("2024-01-01 09:00"), None),
        (5, "AA-BB-Y", "e", 1, "Z", parse_datetime("2024-01-01 08:00"), None),
        (6, "A-B", "f", 0, None, None, None),
    ]
    assert sorted(
        collect_rows(silver.clean_products(bronze(spark, schemas.PRODUCTS, versions)))
    ) == [
        (
            1,
            "X-1",
            " a",
            0,
            "Mountain",
            parse_date("2023-01-01"),
            parse_date("2024-02-29"),
            "AA_BB",
        ),
        (2, "X-1", "b", 12, "Road", parse_date("2024-03-01"), None, "AA_BB"),
        (3, "X-1", "c", -5, "Other Sales", parse_date("2023-06-01"), None, "CC_DD"),
        (4, "Y", "d", 1, "Touring", parse_date("2024-01-01"), None, "AA_BB"),
        (
            5,
            "Y",
            "e",
            1,
            "n/a",
            parse_date("2024-01-01"),
            parse_date("2023-12-31"),
            "AA_BB",
        ),
        (6, "", "f", 0, "n/a", None, None, "A_B"),
    ]


def test_parse_int_dates_matches_python_date_parsing(spark):
    def parse_expected_date(value):
        try:
            return parse_date(str(value)) if len(str(value)) == 8 else None
        except ValueError:
            return None

    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 12024, -2024)
    int_dates = [None, 0, 2024, 240229, 2**31 - 1, -(2**31)]
    int_dates += [
        year * 10000 + month_day for year in years for month_day in range(1400)
    ]
    df = make_df(spark, "raw int, day int", [(value, value) for value in int_dates])
    parsed = dict(collect_rows(cleansing.parse_int_dates(df, ["day"])))
    assert parsed == {value: parse_expected_date(value) for value in int_dates}


def test_amounts_and_prices_are_repaired_from_raw_values(spark):
    int_max = 2**31 - 1
    cases = {
        (30, 3, 10): (30, 10),
        (None, 3, 10): (30, 10),
        (-30, 3, 10): (30, 10),
        (7, 3, 10): (30, 10),
        (30, 0, 10): (0, 10),
        (30, -1, 10): (-10, 10),
        (30, None, 10): (30, 10),
        (0, None, 10): (None, 10),
        (30, 3, None): (30, 10),
        (30, 3, -1): (30, 10),
        (30, 3, 0): (30, 10),
        (11, 3, None): (11, 3),
        (-10, 3, None): (-10, -3),
        (50, 103, None): (50, 0),
        (None, 3, None): (None, None),
        (30, 0, None): (30, None),
        (-30, 0, None): (None, None),
        (1, int_max, int_max): (int_max**2, int_max),
        (-int_max - 1, -1, None): (-int_max - 1, int_max + 1),
    }
    rows = [make_sales_row(amount=a, quantity=q, price=p) for a, q, p in cases]
    cleaned_df = silver.clean_sales(bronze(spark, schemas.SALES, rows))
    assert collect_rows(cleaned_df, "sls_sales", "sls_price") == list(cases.values())


def test_clean_demographics(spark):
    cases = {
        ("NASCU1", TODAY, " female \r"): ("CU1", TODAY, "Female"),
        ("nasCU1", parse_date("2025-01-02"), "M\r"): ("CU1", None, "Male"),
        ("NASNAS1", parse_date("1800-01-01"), "x"): (
            "NAS1",
            parse_date("1800-01-01"),
            "n/a",
        ),
        (" NAS1", None, ""): (" NAS1", None, "n/a"),
        ("NAS", None, "ma\rle"): ("", None, "Male"),
        (None, None, None): (None, None, "n/a"),
    }
    df = silver.clean_demographics(bronze(spark, schemas.DEMOGRAPHICS, cases), TODAY)
    assert collect_rows(df) == list(cases.values())


def test_clean_locations(spark):
    cases = {
        ("CU-0-1", "usa\r"): ("CU01", "United States"),
        ("CU–1 ", " de"): ("CU–1 ", "Germany"),
        ("-", " \r"): ("", "n/a"),
        ("CU2", " france \r"): ("CU2", "france"),
        (None, None): (None, "n/a"),
    }
    df = silver.clean_locations(bronze(spark, schemas.LOCATIONS, cases))
    assert collect_rows(df) == list(cases.values())


def test_multiple_codes_can_map_to_same_label(spark):
    df = make_df(spark, "flag string", [("y",), (" 1",), ("n",), (None,)])
    decoded_df = cleansing.decode_codes(
        df, "flag", {"Y": "yes", "1": "yes"}, default="no"
    )
    assert collect_rows(decoded_df) == [("yes",), ("yes",), ("no",), ("no",)]


def test_null_key_rows_are_dropped_and_reported(spark):
    df = make_df(spark, "a int, b int", [(1, 1), (1, None), (None, None)])
    assert collect_rows(cleansing.drop_null_keys(df, ["a", "b"])) == [(1, 1)]
    assert collect_multiset(cleansing.find_null_key_rows(df, ["a", "b"])) == {
        (1, None): 1,
        (None, None): 1,
    }


def test_conform_to_schema_selects_reorders_and_casts_columns(spark):
    df = make_df(spark, "extra string, b double, a int", [("x", -3.9, 1)])
    conformed_df = conform_to_schema(
        df, schemas.build_schema(a=schemas.TEXT, b=schemas.INT)
    )
    assert conformed_df.dtypes == [("a", "string"), ("b", "int")]
    assert collect_rows(conformed_df) == [("1", -3)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_load_timestamp_ignores_session_time_zone(spark, zone):
    dst_gap_timestamp = parse_datetime("2024-03-10 02:30")
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = add_load_timestamp(spark.range(1), dst_gap_timestamp)
        assert collect_rows(result_df) == [(0, dst_gap_timestamp)]
