"""Read and write the tables in a job's output directory."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import run_concurrently, create_small_df
from riskloom.sources.files import Folder
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)


class Outputs:
    """The output folder ``path`` of a job; without one, a new folder under ``spark.checkpoint.dir``.

    In a ``dry_run`` a delivery writes nothing, so that a debug run cannot replace a real table.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, *, dry_run: bool = False
    ):
        self.spark = spark
        self._dry_run = dry_run
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")

    def child(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.path}/{name}"

    def folder(self, name: str) -> Folder:
        """Return the subdirectory ``name``, which need not exist yet."""
        return Folder(self.spark, self.child(name))

    def table(self, name: str, keys: Sequence[str] = ()) -> StoredTable:
        """Open the stored table ``name``, which need not exist yet."""
        return StoredTable(self.spark, self.child(name), keys)

    def has(self, name: str) -> bool:
        """Return whether the table or document ``name`` has been committed."""
        return self.table(name).version > 0

    def deliver(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table ``name`` with ``df``, log its Parquet location, and return the stored rows."""
        if self._dry_run:
            return df
        table = self.table(name, keys)
        table.replace(df)
        logger.info("Delivered %s as Parquet in %s", name, *table.live_folders())
        return table.read()

    def deliver_all(
        self, tables: Mapping[str, DataFrame], keys: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        stored_dfs = run_concurrently(
            self.spark,
            [partial(self.deliver, *entry, keys) for entry in tables.items()],
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several output tables by name."""
        readers = {name: self.table(name).read for name in names}
        return dict(
            zip(readers, run_concurrently(self.spark, readers.values()), strict=True)
        )

    def deliver_document(self, name: str, document: dict) -> None:
        """Overwrite the small JSON document ``name``, using the same atomic commit as a table."""
        self.table(name).replace(
            create_small_df(self.spark, [(json.dumps(document),)], "document string")
        )

    def read_document(self, name: str) -> dict:
        """Read and parse the JSON document ``name``."""
        return json.loads(self.table(name).read().first().document)
