"""Tests for reading CSV extracts. The malformed lines are synthetic."""

import bz2
import datetime as dt
import gzip
from collections import Counter
from itertools import product

import pytest

from smeltery import schemas
from smeltery.session import session_settings
from smeltery.sources.archive import restore_delivery
from smeltery.sources.extracts import Delivery, read_extract
from tests.support import collect_multiset, make_df

SCHEMA = schemas.build_schema(n=schemas.INT, text=schemas.TEXT, at=schemas.TIMESTAMP)

VALID_LINES = {
    "1, M ,2020-01-01": (1, " M ", dt.datetime(2020, 1, 1)),
    '+2,"q",2020-02-29 23:59:59': (2, '"q"', dt.datetime(2020, 2, 29, 23, 59, 59)),
    ",,": (None, None, None),
    "-2147483648,a\rb\\,": (-(2**31), "a\rb\\", None),
    f"007,{'😀' * 50},": (7, "😀" * 50, None),
}
REJECTED_LINES = {
    "6,z": "field_count",
    '4,"a,b",2020-01-01': "field_count",
    "\t": "field_count",
    "," * 30_000: "field_count",
    "n,text,at": "bad_value",
    " 1,a,": "bad_value",
    "١,a,": "bad_value",
    "2147483648,a,": "bad_value",
    "1,a,2021-02-29": "bad_value",
    "1,a,2021-1-01": "bad_value",
    "1,a,2021-01-01 24:00:00": "bad_value",
    f"1.0,{'a' * 51},": "bad_value",
    f"1,{'a' * 51},": "too_long",
}


def read_text(spark, folder, text):
    (folder / "extract.csv").write_bytes(text.encode())
    return read_extract(spark, str(folder), SCHEMA)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_valid_lines_and_rejects_malformed_lines(spark, tmp_path, ending):
    lines_df = read_text(
        spark,
        tmp_path,
        ending.join(["9,header,", *VALID_LINES, "", "  ", *REJECTED_LINES]),
    )
    assert collect_multiset(
        lines_df.filter("reason is null"), *SCHEMA.names
    ) == Counter(VALID_LINES.values())
    assert collect_multiset(
        lines_df.dropna(subset="reason"), "line_text", "reason"
    ) == Counter(REJECTED_LINES.items())


def test_multi_split_read_skips_only_header(spark, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_text(
            spark, tmp_path, "".join(f"{n},x,\r\n" for n in range(2000))
        )
        assert collect_multiset(lines_df, "n") == Counter((n,) for n in range(1, 2000))


def test_reads_extract_from_multiple_compressed_files(spark, tmp_path):
    (tmp_path / "source_erp").mkdir()
    openers = {
        ".csv": open,
        "_2.csv.gz": gzip.open,
        "_3.csv.bz2": bz2.open,
        "_4.csv.tmp": open,
    }
    for file_number, (suffix, opener) in enumerate(openers.items(), start=1):
        with opener(tmp_path / f"source_erp/loc_a101{suffix}", "wt") as file:
            file.write(f"CID,CNTRY\n{file_number},DE\n")
    path = Delivery(str(tmp_path)).path(schemas.LOCATIONS)
    lines_df = read_extract(spark, path, schemas.BRONZE_SCHEMAS[schemas.LOCATIONS])
    assert collect_multiset(lines_df, "cid") == Counter(zip("123"))


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_skips_only_first_line_of_each_file_even_if_blank(spark, tmp_path, split_bytes):
    openers = {".csv": open, ".csv.gz": gzip.open, ".csv.bz2": bz2.open}
    expected = Counter()
    for file_number, (header, suffix) in enumerate(
        product(["", "  ", "\t", "\r", "0,x,"], openers)
    ):
        rows = [(n, f"file {file_number}", None) for n in range(50)]
        with openers[suffix](tmp_path / f"{file_number}{suffix}", "wb") as file:
            file.write(
                "\n".join([header, *(f"{n},{text}," for n, text, _ in rows)]).encode()
            )
        expected.update(rows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert (
            collect_multiset(
                read_extract(spark, str(tmp_path), SCHEMA), "n", "text", "reason"
            )
            == expected
        )


def test_supports_arbitrary_column_names(spark, tmp_path):
    (tmp_path / "extract.csv").write_text("header\na,b,c\n")
    schema = schemas.build_schema(
        line=schemas.TEXT, file=schemas.TEXT, fields=schemas.TEXT
    )
    lines_df = read_extract(spark, str(tmp_path), schema)
    assert collect_multiset(lines_df, *schema.names, "reason") == {
        ("a", "b", "c", None): 1
    }


def test_archived_file_restored_in_parts_counts_as_one_source_file(spark, tmp_path):
    table = schemas.LOCATIONS
    archived_rows = [
        ("a/x.csv", n, table, f"{n},DE" if n % 10 else "bad") for n in range(1, 101)
    ]
    archived_rows.append(("b/x.csv", 5, table, "bad"))
    archive_df = make_df(
        spark, schemas.SNAPSHOT_SCHEMAS[schemas.EXTRACT_LINES], archived_rows
    )
    delivery = restore_delivery(archive_df, str(tmp_path / "out"), lines_per_part=30)
    headers = Counter(
        part.read_text().split("\n")[0] for part in tmp_path.rglob("part-*")
    )
    assert headers == {"1,DE": 1, "cid,cntry": 4}

    lines_df = read_extract(spark, delivery.path(table), schemas.BRONZE_SCHEMAS[table])
    expected = Counter((str(n),) for n in range(2, 101) if n % 10)
    assert collect_multiset(lines_df.filter("reason is null"), "cid") == expected
    assert sorted(
        collect_multiset(lines_df.dropna(subset="reason"), "source_file").values()
    ) == [1, 10]
