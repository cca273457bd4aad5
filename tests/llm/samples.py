"""Helpers for building small test datasets. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import create_small_df
from tests.comparing import data_folder

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "version pos rank runs spans node label bucket start end length ids score count row shard kept".split()


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").repartition(
            num_partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    assert {tuple(row) for row in df.select(CONFLICTING_COLUMNS).collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }


def words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words that are unlikely to collide across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def prose(seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Return the output of ``words`` joined with spaces."""
    return " ".join(words(seed, count, alphabet))


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table without using Spark."""
    table = pq.read_table(
        f"{data_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with NULLs last, matching ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
