"""Read and write RFC 4180 CSV files with headers. Column names are upper-case on disk and lower-case in Spark."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.schemas import Schema, to_ddl, require_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MULTI_LINE_SETTING = "spark.riskloom.csv.multiLine"
"""Config key for whether records may span lines. If "false", files are split across tasks without a detection scan."""


def read_options(spark: SparkSession) -> dict:
    """Return reader options that validate every file's header and fail fast on malformed rows."""
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true")
    return _CSV_OPTIONS | {
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }


def read_csv(
    spark: SparkSession, path: str | list[str], schema: Schema | None = None
) -> DataFrame:
    """Read CSV files with headers, or a directory of them. Empty fields become NULL; whitespace is preserved.

    Columns are matched by name and typed according to ``schema``. Undeclared columns need an extra pass for schema
    inference, as does detecting multiline records unless ``MULTI_LINE_SETTING`` is set. File size affects neither.
    """
    schema = schema or {}
    reader = spark.read.options(**read_options(spark))
    if spark.conf.get(MULTI_LINE_SETTING, None) is None:
        reader = reader.option("multiLine", _has_multiline_record(spark, path))
    header = [name.lower() for name in reader.csv(path).columns]
    require_columns(str(path), header, schema)

    dtypes = dict(schema)
    if len(header) > len(schema):
        dtypes = {
            name.lower(): dtype
            for name, dtype in reader.csv(path, inferSchema=True).dtypes
        } | dtypes
    return reader.schema(to_ddl({name: dtypes[name] for name in header})).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files with headers, one per task. Raises if ``path`` exists."""
    df.toDF(*(name.upper() for name in df.columns)).write.options(**_CSV_OPTIONS).csv(
        path
    )


def _has_multiline_record(spark: SparkSession, path: str | list[str]) -> bool:
    """Detect multiline records with a parallel text scan for lines that have an odd number of quotes."""
    quote_count = """(octet_length(value) - octet_length(replace(value, '"')))"""
    return not spark.read.text(path).filter(f"{quote_count} % 2 = 1").isEmpty()
