"""Build a small synthetic dataset in which nearly every row is an edge case.

Values are sampled from short lists, so duplicate keys, duplicate rows and ties are common.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starload.model import CSV_HEADERS, SALE_COLUMNS
from tests.builders import HEADER

_NAMES = [
    None,
    "",
    "  ",
    "North",
    "north",
    " North  Hub ",
    "North Hub",
    "Nort Hub",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "tab\t",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "Éa",
    "E\u0301a",
    "Ｚ",
    "😀",
    "😀" * 2000,
    "n" * 2001,
    "#hash",
    "NULL",
]
_VALUES = {
    "branch_id": ["BR1"] * 8
    + ["BR2", "BR10", "br1", "BR1 ", "", None, "UNKNOWN", "X", "😀" * 200],
    "dealer_id": ["D1"] * 6
    + ["D2", "D3", " D1", "d1", "  ", None, "UNKNOWN", "X", "x" * 201, "Ｚ"],
    "model_id": ["A-1"] * 6
    + ["A-2", "a-1", "B-1-EV", "B1", "-1", "B–1", "", None, "a/b=%20-1"],
    "revenue": [100] * 6 + [200, 301, 0, -100, 1, 10**15, None],
    "units_sold": [1] * 8 + [2, 3, 0, -1, 2**31 - 1, None],
    "date_id": [
        "DT00001",
        "DT00002",
        "DT00002 ",
        "DT00002\t",
        "DT00300",
        "DT00000",
        "",
        None,
    ],
    "sale_day": [1] * 5 + [2, 15, 29, 30, 31, 0, None],
    "sale_month": [1, 1, 2, 2, 3, 10, 12, 13, 0, None],
    "sale_year": [2023, 2024, 2025] * 4
    + [2020, 1900, 1582, 1, 9999, 10000, 0, -(2**31), None],
    "branch_name": _NAMES,
    "dealer_name": _NAMES,
}
_LATER_TOKENS = {
    1: [],
    2: ["DT00301", "DT00600"],
    4: [],
    7: ["DT00601", "dt00001", "Ｚ", "😀"],
}
_EDGE_CASE_NUMBERS = [
    "n/a",
    "2.0",
    '"4,180"',
    " 1",
    "+7",
    "007",
    "-0",
    "٣",
    "2147483648",
    "9" * 20,
    '""',
]

_SALE_TYPES = dict.fromkeys(SALE_COLUMNS, "string") | {
    "revenue": "int64",
    **dict.fromkeys(("units_sold", "sale_day", "sale_month", "sale_year"), "int32"),
}
_KEYS = ("dim_branch_key", "dim_model_key", "dim_dealer_key", "dim_date_key")
_TYPES = {
    "csv_lines": dict(
        file_id="int64", delivery_no="int32", line_no="int64", line_text="string"
    ),
    "landing": _SALE_TYPES | {"delivery_no": "int32"},
    "stored_mark": {"last_load": "string"},
    "stored_bronze": _SALE_TYPES,
    "stored_branches": dict(
        dim_branch_key="int64", branch_id="string", branch_name="string"
    ),
    "stored_dealers": dict(
        dim_dealer_key="int64", dealer_id="string", dealer_name="string"
    ),
    "stored_models": dict(
        dim_model_key="int64", model_id="string", model_category="string"
    ),
    "stored_dates": dict(dim_date_key="int64", date_id="string"),
    "stored_facts": dict(revenue="int64", units_sold="int32", rev_per_unit="double")
    | dict.fromkeys(_KEYS, "int64"),
}


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    landing = [
        (*_random_sale(rng, delivery_no), delivery_no)
        for delivery_no in _LATER_TOKENS
        for _ in range(120)
    ]
    landing += [
        (*row[:-1], rng.choice([row[-1], 7])) for row in rng.choices(landing, k=40)
    ]
    landing += [(*[None] * len(SALE_COLUMNS), delivery_no) for delivery_no in (1, 1, 4)]

    def make_dimension_rows(column: str, *attribute_values: list) -> list[tuple]:
        ids = [
            *rng.sample(sorted(set(_VALUES[column]), key=str), 5),
            *_VALUES[column][:2],
            None,
        ]
        keys = rng.sample([*range(1, 10), 2**33], len(ids))
        return [
            (key, member_id, *map(rng.choice, attribute_values))
            for key, member_id in zip(keys, ids)
        ]

    dimensions = {
        "stored_branches": make_dimension_rows("branch_id", _NAMES),
        "stored_models": make_dimension_rows(
            "model_id", ["A", "a", "A ", "", None, "a/b=%20", "c" * 300]
        ),
        "stored_dealers": make_dimension_rows("dealer_id", _NAMES),
        "stored_dates": make_dimension_rows("date_id"),
    }
    # Some orphaned facts reference the surrogate key that the next new member would be assigned.
    foreign_keys = [
        [None, max(rows)[0] + 1, *(row[0] for row in rows + rows[5:7] * 4)]
        for rows in dimensions.values()
    ]
    measures = [_VALUES["revenue"], _VALUES["units_sold"], [None, 1.5]]
    facts = [tuple(map(rng.choice, measures + foreign_keys)) for _ in range(300)]
    return dimensions | {
        "csv_lines": _random_csv_lines(rng),
        "landing": landing,
        "stored_mark": [("DT00001",), (None,), ("DT00002",)],
        "stored_bronze": [row[:-1] for row in rng.choices(landing, k=150)],
        "stored_facts": facts + facts[:20],
    }


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet; tables missing from `rows_by_table` are written empty."""
    for name, types in _TYPES.items():
        records = [
            dict(zip(types, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _random_sale(rng: random.Random, delivery_no: int) -> tuple:
    values = _VALUES | {"date_id": _VALUES["date_id"] + _LATER_TOKENS[delivery_no]}
    return tuple(rng.choice(values[column]) for column in SALE_COLUMNS)


def _random_csv_lines(rng: random.Random) -> list[tuple]:
    default_columns = HEADER.split(",")
    layouts = [
        (1, default_columns),
        (1, default_columns[::-1]),
        (2, [name.upper() for name in default_columns]),
        (2, [f'"{name}"' for name in default_columns] + ['"a,""b"""', ""]),
        (4, default_columns[1:]),
        (7, ["Channel", *default_columns[:-1], "revenue"]),
        (7, [" Branch_ID", *default_columns[1:]]),
    ]
    files = [(7, [HEADER]), (7, ["", "x"]), (7, ['"open', HEADER])]
    for delivery_no, columns in layouts:
        lines = [_random_csv_line(rng, delivery_no, columns) for _ in range(60)]
        lines += [
            "",
            "   ",
            "TOTAL,60",
            ",".join(columns),
            "," * (len(columns) - 1),
            *lines[:3],
        ]
        files.append((delivery_no, [",".join(columns), *lines]))
    return [
        (file_id, delivery_no, 10 * position - 5, line)
        for file_id, (delivery_no, lines) in enumerate(files, start=2**40)
        for position, line in enumerate(lines)
    ]


def _random_csv_line(rng: random.Random, delivery_no: int, columns: list[str]) -> str:
    values = dict(
        zip(map(str.lower, CSV_HEADERS.values()), _random_sale(rng, delivery_no))
    )
    fields = []
    for name in columns:
        value = values.pop(
            name.strip('"').lower(), rng.choice(["Alpha", "ALPHA", "Beta", None])
        )
        text = "" if value is None else str(value).replace("\r\n", "\n")
        if isinstance(value, int) and rng.random() < 0.05:
            text = rng.choice(_EDGE_CASE_NUMBERS)
        elif rng.random() < 0.5:
            text = '"' + text.replace('"', '""') + '"' + "x" * (rng.random() < 0.01)
        fields.append(text)
    return ",".join(fields)
