"""Helpers for writing small source datasets and inspecting results and query plans."""

import contextlib
import io
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_source_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a source table with its declared schema, filling missing columns with NULL."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({c: ARROW_TYPES[dtype] for c, dtype in SCHEMAS[name].items()}),
    )


def write_tables(directory: Path, tables: Mapping[str, pa.Table]) -> str:
    """Append each table as a new part file of its Parquet dataset in ``directory``, and return the directory."""
    for name, table in tables.items():
        table_dir = Path(directory) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        pq.write_table(table, table_dir / ".arriving")
        (table_dir / ".arriving").rename(part_path)
    return str(directory)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with NULLs last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
