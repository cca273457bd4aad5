"""Versioned Parquet tables with atomic replace, append and upsert, safe across failures and reruns.

Every write goes to a new subdirectory and is committed by creating an empty marker file of the same name under
``_commits``. An interrupted write leaves no marker and is ignored. Files are never overwritten or deleted, so
concurrent readers are unaffected; the storage owner may expire any data that ``live_folders`` does not list.
A table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from riskloom.functions.sql import literal, over, quote
from riskloom.operators.joins import build_key_prefilter
from riskloom.session import shuffle_partitions
from riskloom.sources.files import Folder

COMMITS = "_commits"

_REPLACE = "replace"
_APPEND = "append"
_UPSERT = "upsert"
_MERGE = "merge"
_SNAPSHOT = "snapshot"
_CHANGE_FIELDS = [
    StructField("_deleted", BooleanType()),
    StructField("_version", IntegerType()),
]
_BATCH_NAME = re.compile(r"[A-Za-z0-9_-]*")
_BUCKET = "_bucket"
_SCHEMA_FILE = "_schema.json"
_MAX_LISTED_KEYS = 1000


@dataclass(frozen=True)
class _Commit:
    """A write covering versions ``first`` to ``version``. ``buckets`` is its bucket count, or 0 if unbucketed."""

    name: str
    version: int
    kind: str
    batch: str
    first: int
    buckets: int

    @classmethod
    def from_name(cls, name: str) -> "_Commit":
        version, kind, batch, _attempt, *layout = name.split(".")
        return cls(name, int(version), kind, batch, *map(int, layout or [version, 0]))


class StoredTable:
    """A versioned table in the directory ``path``. Upserts require ``keys``, the primary key columns.

    Passing a ``batch`` name makes a write idempotent: a name that is already committed is skipped, so a
    replayed batch is applied only once.

    A keyed table is hash-bucketed and sorted by its first key, so ``rows_for`` reads only the buckets that a
    batch needs. An upsert stores only the changed rows. When there are more than ``merge_after`` live commits, the
    recent ones are compacted; an older commit is included only once the newer ones together reach its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        merge_after: int = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._path = str(path).rstrip("/")
        self._markers = Folder(spark, f"{self._path}/{COMMITS}")
        self._merge_after = merge_after
        self._commits = [_Commit.from_name(name) for name in self._markers.names()]
        self._schemas: dict[int, StructType] = {}

    @property
    def version(self) -> int:
        """The latest version, as of opening the table or the last write through this instance; 0 for a new table."""
        return self._commits[-1].version if self._commits else 0

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits if commit.batch]

    def live_folders(self) -> list[str]:
        """Return the current version's data directories. Without upserts, they can be read as plain Parquet."""
        return [
            self._folder(commit).path for commit in self._live_commits(self.version)
        ]

    def export(self, path: str) -> None:
        """Write the current rows to a new directory of plain Parquet, for readers without this library."""
        self.read().write.parquet(str(path))

    def replace(self, rows: DataFrame, batch: str = "") -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows, _REPLACE, batch)

    def append(self, rows: DataFrame, batch: str = "") -> None:
        """Append ``rows`` to a table without keys."""
        if self.keys:
            raise ValueError(f"{self._path} has keys; upsert into it instead")
        self._commit(rows, _APPEND if self.version else _REPLACE, batch)

    def upsert(
        self, rows: DataFrame, batch: str = "", scope: DataFrame | None = None
    ) -> None:
        """Insert or update ``rows``, which must be unique by key.

        ``scope`` lists the distinct non-null keys that ``rows`` was recomputed for; any of them missing from
        ``rows`` are deleted.
        """
        if not self.keys:
            raise ValueError(f"{self._path} needs keys for an upsert")
        if not self.version:
            self.replace(rows, batch)
            return
        changes_df = rows.selectExpr("*", "false AS _deleted")
        if scope is not None:
            changes_df = scope.join(changes_df, self.keys, "left").fillna(
                {"_deleted": True}
            )
        self._commit(
            changes_df.selectExpr("*", f"{self.version + 1} AS _version"),
            _UPSERT,
            batch,
        )
        if len(live_commits := self._live_commits(self.version)) > self._merge_after:
            self._merge_recent(live_commits)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at its current version, or as of an earlier ``version``."""
        base, *deltas = self._live_commits(self.version if version is None else version)
        appends = [commit for commit in deltas if commit.kind == _APPEND]
        df = self._load(
            [self._folder(commit).path for commit in [base, *appends]],
            self._schema(base),
        )
        return (
            df
            if deltas == appends
            else self._patched(df, self._load_changes(base, deltas), len(deltas))
        )

    def rows_for(self, batch_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return a superset of the rows that match ``batch_df`` on the first key, for use in a join.

        Only matching buckets are read. A small key set is also pushed down as a filter that skips most of each file.
        """
        base, *deltas = live_commits = self._live_commits(
            self.version if version is None else version
        )
        schema = self._schema(base)
        key = quote(self.keys[0])
        keys_df = batch_df.select(
            F.col(key).cast(schema[self.keys[0]].dataType)
        ).distinct()
        key_hashes = keys_df.select(key, F.hash(key)).take(_MAX_LISTED_KEYS + 1)
        bucket_counts = {commit.buckets for commit in live_commits} - {0}
        if len(key_hashes) <= _MAX_LISTED_KEYS:
            bucket_ids = {
                n: {key_hash % n for _, key_hash in key_hashes} for n in bucket_counts
            }
            in_list = (
                ", ".join(
                    literal(value) for value, _ in key_hashes if value is not None
                )
                or "NULL"
            )
            condition = f"{key} IN ({in_list}) OR {any(value is None for value, _ in key_hashes)} AND {key} IS NULL"
        else:
            bucket_rows = {
                n: keys_df.select(F.pmod(F.hash(key), n)).distinct().collect()
                for n in bucket_counts
            }
            bucket_ids = {
                n: {bucket for (bucket,) in rows} for n, rows in bucket_rows.items()
            }
            condition = "true"

        def load_buckets(
            commits: Sequence[_Commit], read_schema: StructType
        ) -> DataFrame:
            paths = [
                path
                for commit in commits
                for path in self._bucket_paths(commit, bucket_ids.get(commit.buckets))
            ]
            return self._load(paths, read_schema).filter(condition)

        dfs = [
            load_buckets([base], schema),
            load_buckets(deltas, StructType([*schema, *_CHANGE_FIELDS])),
        ]
        if len(key_hashes) > _MAX_LISTED_KEYS:
            dfs = list(map(build_key_prefilter(keys_df, self.keys[:1]), dfs))
        return self._patched(*dfs, len(deltas)) if deltas else dfs[0]

    def changed_keys(self, since: int) -> DataFrame | None:
        """Return the keys upserted or deleted after version ``since``.

        Returns ``None`` if the table has since been replaced or appended to, or if that version or a later one expired.
        """
        newer = [commit for commit in self._commits if commit.version > since]
        try:
            baseline = self._live_commits(since)
        except FileNotFoundError:
            return None
        is_complete = len(newer) == self.version - since and all(
            self._folder(c).exists() for c in baseline + newer
        )
        if not is_complete or any(
            commit.kind in (_REPLACE, _APPEND) for commit in newer
        ):
            return None
        upserts = [commit for commit in newer if commit.kind == _UPSERT]
        return self._load_changes(baseline[0], upserts).selectExpr(
            *map(quote, self.keys)
        )

    def _commit(
        self, rows: DataFrame, kind: str, batch: str, first: int | None = None
    ) -> None:
        if not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"A batch name holds only letters, digits, '_' and '-', unlike {batch!r}"
            )
        if batch in self.batches:
            return
        version = self.version + 1
        buckets = shuffle_partitions(self.spark) if self.keys else 0
        commit = _Commit.from_name(
            f"{version:08d}.{kind}.{batch}.{uuid.uuid4().hex[:8]}.{first or version}.{buckets}"
        )
        folder = self._folder(commit)
        if buckets:
            key = quote(self.keys[0])
            bucketed_df = rows.repartition(key).withColumn(
                _BUCKET, F.pmod(F.hash(key), buckets)
            )
            bucketed_df.sortWithinPartitions(_BUCKET, key).write.partitionBy(
                _BUCKET
            ).parquet(folder.path)
            # Store the schema separately: an empty partitioned write produces no files to infer it from.
            folder.write_text(_SCHEMA_FILE, rows.schema.json())
        else:
            rows.write.parquet(folder.path)
        self._markers.mark(commit.name)
        self._commits.append(commit)
        if kind in (_REPLACE, _SNAPSHOT):
            self._schemas = {version: rows.schema}

    def _merge_recent(self, commits: list[_Commit]) -> None:
        """Compact the most recent commits into one. A row is rewritten about once each time the table doubles."""
        sizes = [self._folder(commit).size() for commit in commits]
        start = len(commits) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        if start:
            self._commit(
                self._newest(self._load_changes(commits[0], commits[start:])),
                _MERGE,
                "",
                commits[start].first,
            )
        else:
            self._commit(self.read(), _SNAPSHOT, "")

    def _live_commits(self, version: int) -> list[_Commit]:
        """Return the latest full snapshot at or before ``version``, then the commits needed to reach that version."""
        by_version = {commit.version: commit for commit in self._commits}
        live_commits = []
        while commit := by_version.get(version):
            live_commits.insert(0, commit)
            if commit.kind in (_REPLACE, _SNAPSHOT):
                return live_commits
            version = commit.first - 1
        raise FileNotFoundError(
            f"Version {version} of {self._path} has expired"
            if version
            else f"Nothing has been stored in {self._path}"
        )

    def _patched(
        self, rows: DataFrame, changes_df: DataFrame, n_commits: int
    ) -> DataFrame:
        if not self.keys:
            raise ValueError(f"{self._path} holds upserts; open it with its keys")
        join_condition = " AND ".join(
            f"kept.{quote(key)} <=> changed.{quote(key)}" for key in self.keys
        )
        unchanged_df = rows.alias("kept").join(
            changes_df.alias("changed"), F.expr(join_condition), "left_anti"
        )
        latest_df = self._newest(changes_df) if n_commits > 1 else changes_df
        return unchanged_df.unionByName(
            latest_df.filter("NOT _deleted").drop("_deleted", "_version")
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        with_max_version_df = changes_df.selectExpr(
            "*", f"max(_version) {over(self.keys)} AS _newest"
        )
        return with_max_version_df.filter("_version = _newest").drop("_newest")

    def _folder(self, commit: _Commit) -> Folder:
        return Folder(self.spark, f"{self._path}/{commit.name}")

    def _bucket_paths(self, commit: _Commit, bucket_ids: set[int] | None) -> list[str]:
        folder = self._folder(commit)
        if bucket_ids is None or not folder.exists():
            return [folder.path]
        return [
            folder.child(name)
            for bucket in sorted(bucket_ids)
            if folder.has(name := f"{_BUCKET}={bucket}")
        ]

    def _schema(self, base: _Commit) -> StructType:
        if base.version not in self._schemas:
            folder = self._folder(base)
            if base.buckets:
                self._schemas[base.version] = StructType.fromJson(
                    json.loads(folder.read_text(_SCHEMA_FILE))
                )
            else:
                self._schemas[base.version] = self.spark.read.parquet(
                    folder.path
                ).schema
        return self._schemas[base.version]

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _load_changes(self, base: _Commit, commits: Sequence[_Commit]) -> DataFrame:
        paths = [self._folder(commit).path for commit in commits]
        return self._load(paths, StructType([*self._schema(base), *_CHANGE_FIELDS]))
