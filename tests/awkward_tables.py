"""Small source tables covering the edge cases that real data may contain. All values are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa

from riskloom.sources.schemas import SCHEMAS
from tests.building import make_source_table

EDGE_CASE_STRINGS = [
    None,
    "",
    "nan",
    "a.b`c",
    'say "x", it\'s',
    "Café",
    "Café",
    "${env:HOME}",
    "\\",
    "x" * 1200,
]
EDGE_CASE_STRINGS += ["～", "\U0001f600"]
TYPICAL_CATEGORIES = {
    "code_gender": ["F", "M", "XNA", "xna"],
    "flag_own_car": ["Y", "N", "y"],
    "flag_own_realty": ["Y", "N", "N "],
    "credit_active": ["Active", "Closed", "active", "Closed "],
    "status": ["0", "1", "S", "U", "s"],
    "name_contract_status": ["Approved", "Refused", "Active", "Completed", "ACTIVE"],
}

# Synthetic bureau CSV lines, most of them deliberately malformed, mapped to their expected validation status.
_CSV_LINE_SUFFIX = ",-5,1.5,-1,0,,100.25,0,0,,,2"
CSV_LINES = {
    "1,7,Active,local,Loan" + _CSV_LINE_SUFFIX: "ok",
    '"2","7"," Active ","","a ""b"", c"' + _CSV_LINE_SUFFIX: "ok",
    '3,7,"""",茶,"' + 'y""' * 20_000 + '"' + _CSV_LINE_SUFFIX: "ok",
    "999999999999999999,-007,,," + _CSV_LINE_SUFFIX: "ok",
    ",7,Active,local,Loan" + _CSV_LINE_SUFFIX: "no_key",
    '4,"",Active,local,Loan' + _CSV_LINE_SUFFIX: "no_key",
    "1000000000000000000,7,Active,local,Loan" + _CSV_LINE_SUFFIX: "bad_number",
    "5.0,7,Active,local,Loan" + _CSV_LINE_SUFFIX: "bad_number",
    ",+7,Active,local,Loan" + _CSV_LINE_SUFFIX: "bad_number",
    "6, 7,Active,local,Loan" + _CSV_LINE_SUFFIX: "bad_number",
    "٦,7,Active,local,Loan" + _CSV_LINE_SUFFIX: "bad_number",
    "6,7,Active,local,Loan" + _CSV_LINE_SUFFIX.replace("1.5", "1e5"): "bad_number",
    "6,7,Active,local,Loan" + _CSV_LINE_SUFFIX.replace("1.5", "1."): "bad_number",
    "6,7,Active,local,Loan" + _CSV_LINE_SUFFIX + "\n": "bad_number",
    "6,7,Active,local,Loan" + _CSV_LINE_SUFFIX + ",": "bad_shape",
    '6,7,Act"ive,local,Loan' + _CSV_LINE_SUFFIX: "bad_shape",
    '6,7,"Active"x,local,Loan' + _CSV_LINE_SUFFIX: "bad_shape",
    '6,7,Active,local,"Loan' + _CSV_LINE_SUFFIX: "bad_shape",
    "6,7": "bad_shape",
    " ": "bad_shape",
}


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Build all tables with NULLs, NaNs, signed zeros, sentinels, orphan rows, duplicates, a hot key and negative IDs."""
    rng = random.Random(seed)

    def generate_value(column: str, dtype: str):
        if dtype == "string":
            return rng.choice(
                EDGE_CASE_STRINGS
                if rng.random() < 0.12
                else TYPICAL_CATEGORIES.get(column, ["Plain", "Other kind"])
            )
        if rng.random() < 0.2:
            return rng.choice([None, float("nan")]) if dtype == "double" else None
        if column.startswith("flag_"):
            return int(rng.random() < 0.06)
        if column.startswith("days_") and rng.random() < 0.1:
            return rng.choice([365243, -365243])
        if dtype == "double":
            if column.startswith("ext_") or column.endswith(("_avg", "_mode", "_medi")):
                return rng.randrange(33) / 32
            return rng.choice(
                [
                    0.0,
                    -0.0,
                    rng.randrange(-800, 4000) / 4,
                    rng.randrange(-3000, 0) / 4,
                    12.5,
                ]
            )
        return rng.choice([0, -1, rng.randrange(-5, 3), rng.randrange(-900, 90)])

    def generate_row(table_name: str, **overrides) -> dict:
        columns = SCHEMAS[table_name].items()
        return {
            column: (
                overrides[column]
                if column in overrides
                else generate_value(column, dtype)
            )
            for column, dtype in columns
        }

    def sample_applicant_id() -> int:
        return 3 if rng.random() < 1 / 3 else rng.randrange(-10, 110)

    def generate_history(table_name: str) -> list[dict]:
        rows = [
            generate_row(
                table_name,
                sk_id_curr=sample_applicant_id(),
                sk_id_prev=rng.choice([None, 5, rng.randrange(170)]),
            )
            for _ in range(350)
        ]
        return rows + rows[:20]

    updates = [
        generate_row(
            "bureau_updates",
            update_id=update_id,
            reported_at=datetime(2025, 3, 1) + timedelta(days=rng.randrange(4)),
            sk_id_bureau=rng.randrange(100, 180),
            sk_id_curr=sample_applicant_id(),
        )
        for update_id in range(150)
    ]
    lines = ["HEADER", "", *CSV_LINES, next(iter(CSV_LINES))]
    lines_by_file = {"mixed.csv": lines, "clean.csv": lines[:3], "bare.csv": lines[:1]}
    numbered_lines = [
        (name, line_number, text)
        for name, file_lines in lines_by_file.items()
        for line_number, text in enumerate(file_lines, start=1)
    ]
    rows_by_table = {
        "application_train": [
            generate_row(
                "application_train", sk_id_curr=i, target=int(rng.random() < 0.3)
            )
            for i in range(-8, 80)
        ],
        "application_test": [
            generate_row("application_test", sk_id_curr=i) for i in range(75, 100)
        ],
        "bureau": [
            generate_row("bureau", sk_id_bureau=i, sk_id_curr=sample_applicant_id())
            for i in range(160)
        ],
        "bureau_balance": [
            generate_row("bureau_balance", sk_id_bureau=rng.randrange(60, 190))
            for _ in range(400)
        ],
        "bureau_updates": updates + updates[:15],
        "bureau_csv_lines": [
            dict(zip(SCHEMAS["bureau_csv_lines"], (i, *line)))
            for i, line in enumerate(numbered_lines)
        ],
        "previous_application": [
            generate_row(
                "previous_application", sk_id_prev=i, sk_id_curr=sample_applicant_id()
            )
            for i in range(160)
        ],
        **{
            name: generate_history(name)
            for name in (
                "installments_payments",
                "pos_cash_balance",
                "credit_card_balance",
            )
        },
    }
    orders = [
        {
            "o_orderkey": order_key,
            "o_custkey": rng.choice([None, sample_applicant_id()]),
            "o_orderstatus": rng.choice(["O", "F", "o", None]),
            "o_totalprice": generate_value("price", "double"),
        }
        for order_key in range(120)
    ]
    line_items = [
        {
            "l_orderkey": rng.randrange(130),
            "l_quantity": generate_value("quantity", "double"),
        }
        for _ in range(200)
    ]
    return {
        **{name: make_source_table(name, rows) for name, rows in rows_by_table.items()},
        "customer": pa.table({"c_custkey": list(range(60))}),
        "orders": pa.Table.from_pylist(orders),
        "lineitem": pa.Table.from_pylist(line_items),
    }
