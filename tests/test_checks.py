"""Edge-case tests for the generic data quality checks."""

from smeltery.operators import checks
from tests.support import collect_multiset, make_df, collect_rows


def column(spark, data_type, *values):
    return make_df(spark, f"value {data_type}", [(value,) for value in values])


def collect_values(df):
    return [value for (value,) in collect_rows(df)]


def test_single_null_key_is_a_violation(spark):
    df = column(spark, "int", 1, 2, 2, None)
    assert dict(collect_rows(checks.find_key_violations(df, ["value"]))) == {
        2: 2,
        None: 1,
    }


def test_null_keys_are_orphans_even_if_dimension_has_null_key(spark):
    fact_df = column(spark, "int", 1, 2, 2, None)
    dimension_df = column(spark, "int", 1, None)
    assert dict(
        collect_rows(checks.find_orphan_keys(fact_df, dimension_df, "value"))
    ) == {2: 2, None: 1}


def test_untrimmed_check_flags_only_ascii_spaces(spark):
    df = column(
        spark, "string", " a", "a ", " ", "a b", "", "\ta", "a\r", "a\xa0", None
    )
    assert collect_values(checks.find_untrimmed_rows(df, ["value"])) == [
        " a",
        "a ",
        " ",
    ]
    assert collect_values(
        checks.find_untrimmed_rows(df, ["value"], sides="leading")
    ) == [" a", " "]
    assert collect_values(
        checks.find_untrimmed_rows(df, ["value"], sides="trailing")
    ) == ["a ", " "]


def test_null_or_negative_check_allows_zero(spark):
    df = column(spark, "int", -1, 0, 1, None)
    assert collect_values(checks.find_null_or_negative_rows(df, "value")) == [-1, None]


def test_null_date_does_not_mask_other_ordering_violations(spark):
    rows = [
        (2, 1, None),
        (2, None, 1),
        (2, 1, 1),
        (2, 2, 2),
        (None, 1, 1),
        (2, None, None),
    ]
    df = make_df(spark, "first int, b int, c int", rows)
    assert (
        collect_rows(checks.find_out_of_order_rows(df, "first", ["b", "c"])) == rows[:3]
    )


def test_range_bounds_are_inclusive(spark):
    df = column(spark, "int", 0, 4, 4, 5, 9, 10, None)
    assert sorted(
        collect_values(checks.find_out_of_range_values(df, "value", 5, 9))
    ) == [0, 4, 10]
    assert collect_values(checks.find_invalid_int_dates(df, "value", 5, 9)) == [
        None,
        4,
        4,
        10,
    ]


def test_measure_violations_are_distinct_sorted_and_overflow_safe(spark):
    invalid_rows = [(None, 1, 1), (0, 0, 5), (1, 4, 2**62), (6, -2, -3), (10, 3, 3)]
    df = make_df(
        spark,
        "a bigint, q int, p bigint",
        [*reversed(invalid_rows), *invalid_rows, (6, 2, 3)],
    )
    assert (
        collect_rows(checks.find_measure_violations(df, "a", "q", "p")) == invalid_rows
    )


def test_distinct_values_are_case_and_whitespace_sensitive(spark):
    df = column(spark, "string", "b", "B", "b ", "b", None)
    assert collect_values(checks.get_distinct_values(df, "value", sort=True)) == [
        None,
        "B",
        "b",
        "b ",
    ]
    assert collect_multiset(checks.get_distinct_values(df, "value")).total() == 4
