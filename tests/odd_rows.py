"""Small input tables that cover edge cases. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from holdfast.schema import (
    ADD_ONS,
    ATTRIBUTES,
    CONTRACTS,
    EXPORT_HEADER,
    KEY,
    PAYMENT_METHODS,
    RECORD_COLUMNS,
    STORE_TABLES,
)
from tests.tables import csv_line, make_customer

_YES_NO = ["Yes", "Yes", "No", "No", "No", "yes", "No ", None]
VALUES = {
    "gender": ["Female", "Male", "male", None],
    "senior_citizen": [0, 0, 1, 2, None],
    **dict.fromkeys(
        ("partner", "dependents", "paperless_billing", "phone_service", "churn"),
        _YES_NO,
    ),
    "tenure": [-1, 0, 1, 5, 6, 11, 12, 13, 24, 25, 48, 49, 1000, 1001, None],
    "contract": [*CONTRACTS, *CONTRACTS[:1] * 6, "month-to-month", None],
    "payment_method": [
        *PAYMENT_METHODS,
        *PAYMENT_METHODS[:1] * 9,
        "Chèque",
        "Che\u0300que",
        "a.`b' ${c}\\",
        None,
    ],
    "monthly_charges": [0.0, -12.5, 19.99, 45.25, 70.35, 89.1, 104.8, 118.75, None],
    "total_charges": [0.0, -3.0, 29.85, 840.1, 1889.5, 8684.8, None],
    "multiple_lines": ["Yes", "No", "No phone service", "", None],
    "internet_service": [
        "DSL",
        "Fiber optic",
        "Fiber optic",
        "No",
        "ＦTTH",
        "\U0001f6f0",
        "x" * 450,
        None,
    ],
    **dict.fromkeys(ADD_ONS, ["Yes", "No", "No", "No internet service", "yes", None]),
}
NUMBER_CELLS = [
    *(
        "",
        " ",
        "N/A",
        " 58.40 ",
        "1.05e2",
        "24.0",
        "24.5",
        "NaN",
        "Infinity",
        "980d",
        "0x10",
        "1e999",
    ),
    *("+.5", "7.", ".", "-0", "2147483648", "-2147483648", "٣", "1_0", "\t5"),
]
PAYLOADS = [
    *(
        None,
        "",
        " ",
        "{}",
        "null",
        "[]",
        "[{}]",
        "12",
        '"text"',
        '{"tenure": 3',
        "{'tenure': 3}",
        "{tenure: 3}",
    ),
    *(
        '{"tenure": 3} x',
        '{"tenure": 3}{}',
        '{"tenure": 3},{}',
        '{"tenure": 3}]',
        '{"tenure": 3},0]',
    ),
    *(
        ' {\n"tenure": 3\n}\n',
        '{"tenure": 3, "tenure": 30}',
        '{"tenure": null, "tenure": 3}',
        '{"Tenure": "x"}',
    ),
    *(
        '{"tenure": 3, "tenure": null}',
        '{"tenure": ""}',
        '{"tenure": "two years"}',
        '{"tenure": [1]}',
    ),
    *(
        '{"tenure": " 64.20 ", "partner": true, "dependents": false}',
        '{"partner": "true"}',
        '{"tenure": -4}',
    ),
    *(
        '{"partner": true, "partner": "true"}',
        '{"contract_ordinal": -0.9, "senior_citizen": 1.9, "tenure": 12.5}',
    ),
    *(
        '{"tech_support": null}',
        '{"tech_support": false}',
        '{"tech_support": 0}',
        '{"tech_support": "NO"}',
    ),
    '{"online_backup": "YES", "streaming_tv": 1, "online_security": true, "streaming_movies": " yes"}',
    '{"gender": null, "phone_service": 0, "internet_service": "Fiber\\u0020optic"}',
    '{"agent": {"tenure": "x", "note": "null true }"}, "tenure": 50}',
]
START = datetime(2024, 3, 1, 22, tzinfo=UTC)


def _random_record(rng: random.Random, customer_id: str | None) -> dict:
    return {KEY: customer_id, **{name: rng.choice(VALUES[name]) for name in ATTRIBUTES}}


def _random_timestamp(rng: random.Random) -> datetime | None:
    return (
        None
        if rng.random() < 0.1
        else START + timedelta(minutes=30 * rng.randrange(10))
    )


def _random_store(rng: random.Random, ids: list[str]) -> dict[str, list[dict]]:
    records = [_random_record(rng, customer_id) for customer_id in ids]
    records += [make_customer(f"TWIN-{i}", churn="Yes") for i in range(25)]
    return {
        table: [
            *records[:i],
            *records[i + 2 :],
            _random_record(rng, "c-7"),
            _random_record(rng, f" C-{i}"),
        ]
        for i, table in enumerate(STORE_TABLES)
    }


def numbered_lines(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _random_export(rng: random.Random, ids: list[str]) -> list[dict]:
    header = ",".join(EXPORT_HEADER)
    valid_line = csv_line(make_customer("C-1"))
    quoted_line = ",".join(f'"{cell}"' for cell in valid_line.split(","))
    escaped_line = csv_line(make_customer('"Q,""1"', gender='"a,b"'))
    numeric_lines = [
        csv_line(make_customer(f"N-{i}", tenure=cell, total_charges=cell))
        for i, cell in enumerate(NUMBER_CELLS)
    ]
    files = {
        "a.csv": [
            header,
            *(
                csv_line(_random_record(rng, rng.choice([customer_id, "UNKNOWN"])))
                for customer_id in ids
            ),
            *numeric_lines,
        ],
        "B.csv": [
            f"\N{BYTE ORDER MARK}{header}\r",
            f"{quoted_line}\r",
            "\r",
            "",
            f"{escaped_line}\r",
        ],
        "c.csv": [
            valid_line,
            *(
                valid_line[:40],
                valid_line + valid_line,
                valid_line + ",",
                valid_line.replace(",", ";"),
                '"' + valid_line,
                valid_line + "\r\r",
                " ",
            ),
            *(
                csv_line(make_customer(customer_id))
                for customer_id in ("", "  ", '""', 'A"B', '"A"B', "c-1", "C-1 ")
            ),
        ],
    }
    return numbered_lines(files)


def _random_branch_export(rng: random.Random, ids: list[str]) -> list[dict]:
    extra_headers = {
        "note": '"Note, internal"',
        "nameless": "",
        "lower": "churn",
        "again": "tenure",
    }
    headers = dict(zip(RECORD_COLUMNS, EXPORT_HEADER)) | extra_headers
    extra_values = dict.fromkeys(extra_headers, "7")

    def build_lines(columns: list[str], **header_overrides: str) -> list[str]:
        records = [
            _random_record(rng, rng.choice([*ids[:40], "", " "])) | extra_values
            for _ in range(15)
        ]
        lines = [
            csv_line(record, columns)
            for record in (headers | header_overrides, *records)
        ]
        return [*lines, "", lines[1][:30], f"{lines[2]},", f'"{lines[3]}']

    shuffled_columns = rng.sample(RECORD_COLUMNS, len(RECORD_COLUMNS))
    crlf_lines = [
        f"{line}\r"
        for line in build_lines(
            shuffled_columns,
            **{name: f'"{headers[name]}"' for name in shuffled_columns},
        )
    ]
    files = {
        "a.csv": build_lines(
            ["lower", "note", *reversed(RECORD_COLUMNS), "nameless", "again"]
        ),
        "B.csv": [f"\N{BYTE ORDER MARK}{crlf_lines[0]}", *crlf_lines[1:]],
        "c.csv": build_lines(shuffled_columns)[:1],
        "w.csv": build_lines(shuffled_columns, tenure="Tenure", contract="Contract "),
        "x.csv": build_lines(shuffled_columns, gender='"gender'),
        "y.csv": build_lines(shuffled_columns)[1:],
    }
    return [
        *numbered_lines(files),
        *numbered_lines({"z.csv": build_lines(shuffled_columns)})[1:],
    ]


def _random_updates(rng: random.Random, ids: list[str]) -> list[dict]:
    records = [
        _random_record(
            rng, rng.choice([customer_id, customer_id, ids[0], f"NEW-{customer_id}"])
        )
        for customer_id in ids
    ]
    records += [_random_record(rng, customer_id) for customer_id in (None, "", "  ")]
    records += [
        make_customer(f"N-{i}", tenure=cell, monthly_charges=cell)
        for i, cell in enumerate(NUMBER_CELLS)
    ]
    records.append(make_customer("TWIN-0", churn="Yes"))
    rows = [
        {
            "update_id": i,
            "exported_at": _random_timestamp(rng),
            **{k: v if v is None else str(v) for k, v in record.items()},
        }
        for i, record in enumerate(records)
    ]
    return rows + rows[::7]


def _random_form_payload(rng: random.Random) -> str:
    record = _random_record(rng, None)
    string_fields = (
        "internet_service",
        "tech_support",
        "payment_method",
        *rng.choice([(), ("gender", *ADD_ONS)]),
    )
    numeric_values = {
        name: record[name] or 0
        for name in ("tenure", "monthly_charges", "total_charges")
    }
    return json.dumps(
        {
            **numeric_values,
            "contract_ordinal": rng.randrange(3),
            **{name: record[name] for name in string_fields},
        }
    )


def _random_requests(rng: random.Random, ids: list[str]) -> list[dict]:
    payloads = [*PAYLOADS, *(_random_form_payload(rng) for _ in range(150))]
    requester_ids = [None, "nobody", *ids[:12], *ids[:1] * 6]
    rows = [
        {
            "request_id": i,
            "requested_at": _random_timestamp(rng),
            KEY: rng.choice(requester_ids),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]
    return rows + rows[::5]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    ids = [f"C-{i}" for i in range(160)]
    return {
        **_random_store(rng, ids),
        "export_lines": _random_export(rng, ids),
        "customer_updates": _random_updates(rng, ids),
        "score_requests": _random_requests(rng, ids),
        "branch_export_lines": _random_branch_export(rng, ids),
    }
