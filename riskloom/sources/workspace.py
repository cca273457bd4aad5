"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, and make sure that checkpoints have a home.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, grouped by Spark application for easy cleanup."""
    return f"{ensure_checkpoint_dir(spark)}/riskloom/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving later queries column pruning and accurate size statistics."""
    return _write_and_reread(df, _scope_folder.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Redirect ``materialize`` calls in the block to a new scratch directory, which is deleted on exit.

    Yields a function like ``materialize`` for results that must outlive the block.
    """
    parent_dir = _scope_folder.get()
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield lambda df: _write_and_reread(df, parent_dir)
    finally:
        _scope_folder.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(scope_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, which is cheaper than Parquet when all columns are read back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _write_and_reread(df: DataFrame, scope_dir: str | None) -> DataFrame:
    spark = df.sparkSession
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "scratch")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
