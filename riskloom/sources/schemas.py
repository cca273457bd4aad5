"""Schemas of the lender's tables, and the column names and constants they share."""

from collections.abc import Collection, Mapping

from riskloom.functions.sql import quote

Schema = Mapping[str, str]
"""Mapping of column name to Spark SQL type name, in column order."""

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
LABEL = "target"
ORIGIN = "origin"

# Sentinel values for an unset day offset and for the gender code of an invalid application.
DAYS_SENTINEL = 365243
INVALID_GENDER = "XNA"

DEBUG_ROWS = 10_000
"""Row limit per source table in a debug run."""

EXTERNAL_SCORES = ["ext_source_1", "ext_source_2", "ext_source_3"]
SCHEDULE_DAYS = [
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
]
_BUILDING_STEMS = [
    "apartments",
    "basementarea",
    "years_beginexpluatation",
    "years_build",
    "commonarea",
    "elevators",
    "entrances",
    "floorsmax",
    "floorsmin",
    "landarea",
    "livingapartments",
    "livingarea",
    "nonlivingapartments",
    "nonlivingarea",
]
BUILDING_MEASURES = [
    f"{stem}_{stat}" for stat in ("avg", "mode", "medi") for stem in _BUILDING_STEMS
]

_APPLICATION_SCHEMA = {
    "name_contract_type": "string",
    "code_gender": "string",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    "cnt_children": "bigint",
    "cnt_fam_members": "double",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "income_type": "string",
    "occupation_type": "string",
    "organization_type": "string",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "days_last_phone_change": "double",
    "own_car_age": "double",
    "flag_phone": "int",
    "flag_email": "int",
    "region_rating_client": "bigint",
    "region_rating_client_w_city": "bigint",
    **dict.fromkeys(EXTERNAL_SCORES, "double"),
    **dict.fromkeys(BUILDING_MEASURES, "double"),
    "totalarea_mode": "double",
    "obs_30_cnt_social_circle": "double",
    "obs_60_cnt_social_circle": "double",
    **{f"flag_document_{number}": "int" for number in range(2, 22)},
}
_BUREAU_SCHEMA = {
    CREDIT_ID: "bigint",
    APPLICANT_ID: "bigint",
    "credit_active": "string",
    "credit_currency": "string",
    "credit_type": "string",
    "days_credit": "bigint",
    "days_credit_enddate": "double",
    "days_credit_update": "bigint",
    "credit_day_overdue": "bigint",
    "amt_credit_max_overdue": "double",
    "amt_credit_sum": "double",
    "amt_credit_sum_debt": "double",
    "amt_credit_sum_overdue": "double",
    "amt_credit_sum_limit": "double",
    "amt_annuity": "double",
    "cnt_credit_prolong": "bigint",
}

SOURCE_SCHEMAS: dict[str, Schema] = {
    "application_train": {APPLICANT_ID: "bigint", LABEL: "int", **_APPLICATION_SCHEMA},
    "application_test": {APPLICANT_ID: "bigint", **_APPLICATION_SCHEMA},
    "bureau": _BUREAU_SCHEMA,
    "bureau_balance": {
        CREDIT_ID: "bigint",
        "months_balance": "bigint",
        "status": "string",
    },
    "previous_application": {
        LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "name_contract_type": "string",
        "name_contract_status": "string",
        "loan_purpose": "string",
        "channel_type": "string",
        "amt_annuity": "double",
        "amt_application": "double",
        "amt_credit": "double",
        "amt_down_payment": "double",
        "amt_goods_price": "double",
        "hour_appr_process_start": "bigint",
        "rate_down_payment": "double",
        "days_decision": "bigint",
        "cnt_payment": "double",
        **dict.fromkeys(SCHEDULE_DAYS, "double"),
    },
    "pos_cash_balance": {
        APPLICANT_ID: "bigint",
        LOAN_ID: "bigint",
        "months_balance": "bigint",
        "sk_dpd": "bigint",
        "sk_dpd_def": "bigint",
        "name_contract_status": "string",
    },
    "installments_payments": {
        APPLICANT_ID: "bigint",
        LOAN_ID: "bigint",
        "num_instalment_version": "double",
        "num_instalment_number": "bigint",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    "credit_card_balance": {
        APPLICANT_ID: "bigint",
        LOAN_ID: "bigint",
        "months_balance": "bigint",
        "amt_balance": "double",
        "amt_credit_limit_actual": "double",
        "amt_drawings_atm_current": "double",
        "amt_drawings_current": "double",
        "amt_inst_min_regularity": "double",
        "amt_payment_current": "double",
        "cnt_drawings_current": "bigint",
        "cnt_instalment_mature_cum": "double",
        "sk_dpd": "bigint",
        "name_contract_status": "string",
    },
}
"""Schemas of the eight source tables that the model is built from."""

FEED_SCHEMAS: dict[str, Schema] = {
    "bureau_updates": {
        "update_id": "bigint",
        "reported_at": "timestamp_ntz",
        **_BUREAU_SCHEMA,
    },
    "bureau_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
}
"""Schemas of the incremental feeds from the credit bureau."""

SCHEMAS = SOURCE_SCHEMAS | FEED_SCHEMAS
APPLICATION_TABLES = {"train": "application_train", "test": "application_test"}
HISTORY_TABLES = [
    name for name in SOURCE_SCHEMAS if name not in APPLICATION_TABLES.values()
]


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark's readers."""
    return ", ".join(f"{quote(name)} {dtype}" for name, dtype in schema.items())


def require_columns(path: str, columns: Collection[str], schema: Schema) -> None:
    """Raise ``ValueError`` if any column in ``schema`` is missing from the ``columns`` read from ``path``."""
    missing = [name for name in schema if name not in columns]
    if missing:
        raise ValueError(f"{path} lacks the declared columns {', '.join(missing)}")
