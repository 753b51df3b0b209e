import csv
import io
import logging

import pytest
from pyspark.sql import functions as F
from holdfast.functions.numbers import parse_double, parse_int
from holdfast.schema import EXPORT_HEADER, RECORD_COLUMNS
from holdfast.session import session_settings, small_frame

HEADERS = dict(zip(RECORD_COLUMNS, EXPORT_HEADER))


def write_export(target_dir, export_name="export", **files):
    (target_dir / export_name).mkdir(parents=True)
    for name, lines in files.items():
        (target_dir / export_name / f"{name}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(target_dir)


def test_parses_numeric_strings_and_returns_null_for_invalid_values(spark):
    cases = [
        (" 58.40 ", 58.4, None),
        ("24.0", 24.0, 24),
        ("1.05e2", 105.0, 105),
        ("+.5", 0.5, None),
        ("7.", 7.0, 7),
        ("2147483648", 2147483648.0, None),
        ("-2147483648", -2147483648.0, -2147483648),
        *(
            (cell, None, None)
            for cell in (
                None,
                "",
                " ",
                ".",
                "N/A",
                "1,318.60",
                "NaN",
                "980d",
                "1e999",
                "5\n",
            )
        ),
    ]
    df = small_frame(spark, [case[:1] for case in cases], "cell string")
    assert (
        df.select(
            "cell", parse_double(F.col("cell")), parse_int(F.col("cell"))
        ).collect()
        == cases
    )
