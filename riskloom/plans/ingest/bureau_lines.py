"""Parsing and validation of raw CSV lines from a credit bureau."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import project
from riskloom.session import spread
from riskloom.sources.catalog import Sources
from riskloom.sources.csv_lines import ACCEPTED, VERDICT, infer_field_types, parse_lines
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, SCHEMAS
from riskloom.sources.workspace import checkpoint

IS_RECORD = "(line_no <> 1 AND raw_line <> '')"
"""Excludes headers and empty lines, which are neither accepted nor rejected."""

IS_ACCEPTED = f"({IS_RECORD} AND {ACCEPTED})"
IS_REJECTED = f"({IS_RECORD} AND NOT {ACCEPTED})"

_CREDIT_SCHEMA = SCHEMAS["bureau"]


def parse_credit_lines(lines: DataFrame) -> DataFrame:
    """Add a validation result to every line and parse valid lines into typed bureau credit columns."""
    return parse_lines(
        lines, "raw_line", _CREDIT_SCHEMA, required=[CREDIT_ID, APPLICANT_ID]
    )


def split_accepted_and_quarantined(parsed: DataFrame) -> dict[str, DataFrame]:
    """Return typed ``accepted_credits``, and ``quarantined_lines`` with their raw text and validation result."""
    return {
        "accepted_credits": project(
            parsed.filter(IS_ACCEPTED), ["line_id", *_CREDIT_SCHEMA]
        ),
        "quarantined_lines": project(
            parsed.filter(IS_REJECTED), [*SCHEMAS["bureau_csv_lines"], VERDICT]
        ),
    }


def csv_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid bureau lines as typed rows, quarantine the rest, and return each record's validation result."""
    parsed = checkpoint(parse_credit_lines(_records(spark, source_dir)))
    Outputs(spark, output_dir).deliver_all(split_accepted_and_quarantined(parsed))
    return project(parsed, ["line_id", VERDICT, *_CREDIT_SCHEMA])


def csv_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each bureau file's field types from all of its records to detect schema drift."""
    return infer_field_types(
        _records(spark, source_dir), "raw_line", len(_CREDIT_SCHEMA), ["file_name"]
    )


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(
        Sources(spark, source_dir).table("bureau_csv_lines"), "line_id"
    ).filter(IS_RECORD)
