"""Tests for CSV cell parsing. All malformed values are synthetic."""

import random
from datetime import date

import pytest

from tests.builders import csv_line, evaluate_column_function
from tillhouse.functions.cells import (
    CELL_READERS,
    NULL_MARKERS,
    plain_header,
    split_fields,
)

VALID_CELLS = {
    "string": {
        " NA": " NA",
        "none": "none",
        "007": "007",
        " ": " ",
        "NA,N/A": "NA,N/A",
    },
    "double": {"1.5": 1.5, " -2 ": -2.0, "+1e3": 1000.0, "007.50E-1": 0.75},
    "bigint": {
        "46": 46,
        " 046 ": 46,
        "46.0": 46,
        "4.6e1": 46,
        "4600e-2": 46,
        "-0.0": 0,
        f"{2**63 - 1}.0": 2**63 - 1,
    },
    "boolean": {"True": True, " FALSE ": False},
    "date": dict.fromkeys(
        ["2024-02-29", " 2024-02-29 ", "2024-02-29T23:59", "2024-02-29 x\ny"],
        date(2024, 2, 29),
    ),
}
INVALID_CELLS = {
    "string": [],
    "double": [
        "1,5",
        "INR 5",
        ".5",
        "5.",
        "1d",
        "Infinity",
        "nan",
        "1\n",
        "\t1",
        " ",
        "٣",
    ],
    "bigint": [
        "46.5",
        "abc",
        str(2**63),
        "1e19",
        "1e999999999999",
        "1e-999999999",
        "46." + "0" * 40 + "1",
    ],
    "boolean": ["yes", "1", "t", "true\n"],
    "date": [
        "2024-02-30",
        "2024",
        "2024-2-9",
        "31/05/2026",
        "2024-02-29x",
        "0000-01-01",
        "NaT",
    ],
}


@pytest.mark.parametrize("dtype", CELL_READERS)
def test_valid_cells_are_parsed_and_invalid_cells_become_null(spark, dtype):
    expected = VALID_CELLS[dtype] | dict.fromkeys(
        [*INVALID_CELLS[dtype], *NULL_MARKERS, None]
    )
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(
                    spark, CELL_READERS[dtype], "string", expected
                ),
            )
        )
        == expected
    )


def test_split_fields_round_trips_quoted_csv(spark):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('a ,"\\\r\né👍', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(2000)
    ]
    records.append(['x",' * 100_000, "end"])
    assert (
        evaluate_column_function(spark, split_fields, "string", map(csv_line, records))
        == records
    )


def test_plain_header_preserves_column_positions(spark):
    headers = ['a,"b",c', '"a,b",c', '"say ""a""",b', '"",a', '"a"",""b",c']
    assert evaluate_column_function(spark, plain_header, "string", headers) == [
        "a,b,c",
        ",c",
        ",b",
        ",a",
        ",c",
    ]
