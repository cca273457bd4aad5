"""Source catalog for a job's input directory: resolves tables, validates columns and replaces NaN with NULL."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import replace_nans_with_null
from riskloom.operators.reshaping import union_with_tag
from riskloom.operators.top_rows import limit_by_id
from riskloom.session import run_concurrently
from riskloom.sources import csv_files
from riskloom.sources.files import Folder
from riskloom.sources.schemas import (
    APPLICATION_TABLES,
    DEBUG_ROWS,
    ORIGIN,
    SCHEMAS,
    Schema,
    to_ddl,
    require_columns,
)
from riskloom.sources.stored_table import COMMITS, StoredTable
from riskloom.sources.workspace import checkpoint


class Sources:
    """Catalog of the source tables in the directory ``path``.

    A table ``name`` resolves, case-insensitively, to the file or directory ``name.parquet`` or ``name.csv``, or to
    the stored table or Parquet directory ``name``. It must contain the columns declared in ``schemas``; extra
    columns are allowed. Pass ``schemas={}`` to skip validation.

    ``row_limit`` limits every table to its first rows for a debug run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schemas: Mapping[str, Schema] = SCHEMAS,
        row_limit: int | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._entries = {entry.lower(): entry for entry in self._folder.names()}
        self._schemas = schemas
        self._row_limit = row_limit
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, path: str, debug: bool) -> "Sources":
        """Create a catalog that reads full tables, or the first ``DEBUG_ROWS`` rows of each if ``debug`` is set."""
        return cls(spark, path, row_limit=DEBUG_ROWS if debug else None)

    def table(self, name: str) -> DataFrame:
        """Return the table ``name``."""
        if name not in self._opened:
            df = replace_nans_with_null(self._read(name))
            if self._row_limit is not None:
                df = checkpoint(limit_by_id(df, self._row_limit))
            self._opened[name] = df
        return self._opened[name]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return several tables by name, listing their files concurrently."""
        names = list(names)
        run_concurrently(
            self.spark,
            [partial(self.table, name) for name in names if name not in self._opened],
        )
        return {name: self._opened[name] for name in names}

    def applications_by_origin(self) -> dict[str, DataFrame]:
        """Return the labelled applications under 'train' and the unlabelled ones under 'test'."""
        tables = self.tables(APPLICATION_TABLES.values())
        return {origin: tables[name] for origin, name in APPLICATION_TABLES.items()}

    def applications(self) -> DataFrame:
        """Return the union of both application tables, tagged with ``origin``. Test rows have a NULL label."""
        return union_with_tag(self.applications_by_origin(), ORIGIN)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing and future files of the table ``name``. Its directory may initially be empty."""
        entry = self._find(name)
        if self._is_stored_table(entry):
            raise ValueError(
                f"{self._folder.child(entry)} is a stored table; only plain files can stream"
            )
        has_files = not Folder(self.spark, self._folder.child(entry)).is_empty()
        reader = self.spark.readStream.schema(
            self._read(name).schema if has_files else to_ddl(self._schemas[name])
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob, so wrap a single file name in a glob that matches only it.
        path = self._folder.child(
            f"{{{entry}}}" if self._folder.has_file(entry) else entry
        )
        if entry.lower().endswith(".csv"):
            return replace_nans_with_null(
                reader.options(**csv_files.read_options(self.spark)).csv(path)
            )
        return replace_nans_with_null(reader.parquet(path))

    def files(self, name: str) -> DataFrame:
        """Return the ``path``, ``length`` and ``modificationTime`` of the table's files, without reading them."""
        entry = self._find(name)
        paths = [self._folder.child(entry)]
        if self._is_stored_table(entry):
            paths = StoredTable(self.spark, *paths).live_folders()
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
            .drop("content")
        )

    def rows_in(self, name: str, files: list[str]) -> DataFrame:
        """Read only the given ``files`` of the table ``name``."""
        return (
            replace_nans_with_null(self._read(name, files))
            if files
            else self.table(name).limit(0)
        )

    def _find(self, name: str) -> str:
        for candidate in (f"{name}.parquet", f"{name}.csv", name):
            if candidate in self._entries:
                return self._entries[candidate]
        raise FileNotFoundError(
            f"{self._folder.path} holds no {name}.parquet, {name}.csv or {name}"
        )

    def _is_stored_table(self, entry: str) -> bool:
        return "." not in entry and self._folder.has(f"{entry}/{COMMITS}")

    def _read(self, name: str, files: list[str] | None = None) -> DataFrame:
        entry = self._find(name)
        path = self._folder.child(entry)
        declared_schema = self._schemas.get(name, {})
        if entry.lower().endswith(".csv"):
            return csv_files.read_csv(self.spark, files or path, declared_schema)
        if self._is_stored_table(entry):
            df = StoredTable(self.spark, path).read()
            df = self.spark.read.schema(df.schema).parquet(*files) if files else df
        elif files and not self._folder.has_file(entry):
            df = self.spark.read.option("basePath", path).parquet(*files)
        else:
            df = self.spark.read.parquet(path)
        columns = [column.lower() for column in df.columns]
        require_columns(path, columns, declared_schema)
        return df if columns == df.columns else df.toDF(*columns)
