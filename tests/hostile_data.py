"""Small synthetic test tables in which nearly every value is an edge case.

Values are sampled from small pools, so nulls, ties, duplicate keys and duplicate rows are common.
"""

import datetime as dt
import random

from smeltery import schemas

_INT_MAX, _INT_MIN = 2**31 - 1, -(2**31)

_IDS = [None, -7, 0, 2**62, 2**63 - 1, -(2**63), *range(1, 60)]
_CUSTOMER_NUMBERS = [
    None,
    "",
    " ",
    "CU1 ",
    " CU1",
    "cu1",
    *(f"CU{n}" for n in range(30)),
]
_FIRST_NAMES = [None, "", "  ", "Ari", " ARI ", "ari", "Ari\t", "Élan", "ÉLAN"]
_LAST_NAMES = [
    None,
    "",
    "O",
    "Oz",
    "Ozz",
    "oZ ",
    "Öz",
    "Zo",
    "O😀",
    "Oｚ",
    " Oz",
    '"Oz"',
]
_CODES = [
    None,
    "",
    " ",
    "M",
    "m ",
    " S",
    "f",
    "F",
    "M\r",
    "r",
    "T",
    "Male",
    " female \r",
    "n/a",
]
_CREATE_DATES = [
    None,
    *map(dt.date.fromisoformat, ["0001-01-02", "2020-02-29", "2024-12-31"]),
]
_BIRTH_DATES = [
    None,
    *map(
        dt.date.fromisoformat, ["1582-10-10", "1916-02-09", "1916-02-10", "1965-01-01"]
    ),
    *map(
        dt.date.fromisoformat, ["1995-01-01", "1995-01-02", "2025-01-01", "2025-01-02"]
    ),
]
_COUNTRIES = [
    None,
    "",
    " \r",
    "us",
    "USA\r",
    " de",
    "U\rS",
    "France",
    "FRANCE\r",
    "n/a",
    "日本",
]
_SHORT_PRODUCT_KEYS = ["", "p1", "P1 ", "ｚ", "😀", *(f"P{n}" for n in range(6))]
_FULL_PRODUCT_KEYS = [
    None,
    "",
    "A-B",
    *(f"{p}-{k}" for p in ("AA-B1", "CC-D2") for k in _SHORT_PRODUCT_KEYS),
]
_START_TIMESTAMPS = [
    None,
    *map(
        dt.datetime.fromisoformat,
        ["2023-01-01", "2023-01-01 08:00", "2023-01-01 23:59:59"],
    ),
    *map(
        dt.datetime.fromisoformat,
        ["1500-06-01", "2024-02-29", "2024-03-01", "9999-12-31"],
    ),
]
_INT_DATES = [
    *(None, 0, -1, 2024, 240229, 2024022, 120240229, -20240229, _INT_MAX, _INT_MIN),
    *(10000101, 15821010, 18991231, 19000101, 19000229, 20500101, 20500102, 99991231),
    *(20230229, 20231301, 20230100, 20230431, 20230101, 20230228, 20230301, 20231231),
    *(20240101, 20240228, 20240229, 20240301, 20240307, 20240328, 20240630, 20240701),
    *(20240929, 20240930, 20241231, 20250101, 20250102),
]
_MEASURES = [None, 0, -3, 1, 2, 3, 10, 30, 31, 100]

_CUSTOMER_VALUE_POOLS = (
    _IDS,
    _CUSTOMER_NUMBERS,
    _FIRST_NAMES,
    _LAST_NAMES,
    _CODES,
    _CODES,
    _CREATE_DATES,
)
_PRODUCT_VALUE_POOLS = (
    _IDS,
    _FULL_PRODUCT_KEYS,
    _FIRST_NAMES,
    [*_MEASURES, _INT_MAX],
    _CODES,
    _START_TIMESTAMPS,
    _START_TIMESTAMPS,
)
_SALES_VALUE_POOLS = (
    [None, "", "so1", "SO1 ", *(f"SO{n}" for n in range(70))],
    [None, "unknown", *_SHORT_PRODUCT_KEYS],
    [*_IDS[:20], 999],
    *[_INT_DATES] * 3,
    [*_MEASURES, _INT_MIN],
    [*_MEASURES, -1],
    [*_MEASURES, _INT_MAX],
)
_ERP_IDS = [
    None,
    *(p + n for p in ("", "NAS", "nas", "NASNAS") for n in _CUSTOMER_NUMBERS[1:]),
]
_LOCATION_IDS = [
    None,
    "-",
    "CU–1",
    *(n.replace("CU", "C-U-") for n in _CUSTOMER_NUMBERS[1:]),
]
_LABELS = [None, "", " ", "Bikes", "Bikes ", "Yes\r", "n/a"]
_TABLE_SPECS = {
    schemas.CUSTOMERS: (_CUSTOMER_VALUE_POOLS, 150),
    schemas.PRODUCTS: (_PRODUCT_VALUE_POOLS, 80),
    schemas.SALES: (_SALES_VALUE_POOLS, 500),
    schemas.DEMOGRAPHICS: ((_ERP_IDS, _BIRTH_DATES, _CODES), 70),
    schemas.LOCATIONS: ((_LOCATION_IDS, _COUNTRIES), 50),
    schemas.CATEGORIES: (
        ([None, "AA_B1", "CC_D2", "aa_b1"], _LABELS, _LABELS, _LABELS),
        8,
    ),
    schemas.NEXT_CUSTOMERS: (_CUSTOMER_VALUE_POOLS, 40),
    schemas.LATE_PRODUCTS: (_PRODUCT_VALUE_POOLS, 15),
    schemas.LATE_SALES: (_SALES_VALUE_POOLS, 30),
}

_MALFORMED_FIELDS = [
    *(
        "x",
        " 1",
        "1 ",
        "+5",
        "-0",
        "007",
        "1.0",
        "1e3",
        "١٢",
        "2147483648",
        "9" * 20,
        "-",
        '"a,b"',
    ),
    *("2023-02-29", "2023-1-01", "2023", "2023-01-01T00:00:00", "2023-01-01 24:00:00"),
    *(
        "2023-01-01 10:00",
        "2023-01-01 10:00:60",
        "2023-01-01 ",
        "a\rb",
        "\x00",
        "\\",
        "#",
    ),
    *("😀" * 50, "😀" * 51, "x" * 6000),
]
_MALFORMED_LINES = ["", "   ", "\r", " \r", "\r\r", "\t", ",", "," * 30_000, "\ufeff,"]


def generate_adversarial_tables(seed=0):
    """Generate edge-case rows for every table in a snapshot, keyed by table name."""
    rng = random.Random(seed)
    tables = {}
    for name, (value_pools, row_count) in _TABLE_SPECS.items():
        rows = [tuple(map(rng.choice, value_pools)) for _ in range(row_count)]
        tables[name] = [*rows, *rows[::7], (None,) * len(value_pools)]
    tables[schemas.NEXT_CUSTOMERS] += tables[schemas.CUSTOMERS][:100]
    tables[schemas.EXTRACT_LINES] = list(_generate_archive_rows(rng, tables))
    return tables


def _generate_archive_rows(rng, tables):
    yield ("notes.csv", 2, "no_such_table", "a,b")
    for name in schemas.BRONZE_SCHEMAS:
        lines = [
            _generate_csv_line(rng, row) for row in tables[name]
        ] + _MALFORMED_LINES
        file_count = 1 if name == schemas.SALES else 6
        for file_index in range(file_count):
            header = ["", "any,thing", lines[0]][file_index % 3]
            for line_no, text in enumerate(
                [header, *lines[file_index::file_count]], start=1
            ):
                yield (f"é {file_index}/[{name}]*.csv", line_no, name, text)


def _generate_csv_line(rng, row):
    fields = ["" if value is None else str(value) for value in row]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
    return ",".join(fields) + rng.choice(["", "\r"])
