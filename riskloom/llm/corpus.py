"""Shared schema conventions for document tables, and helpers for staging intermediate tables.

A document table has an integer ``doc_id`` and a ``text`` column. All other columns, regardless of name, are never
read and pass through unchanged. Rows with the same id and text are one document and get the same result. Rows
with the same id but different text are separate documents, in an arbitrary but deterministic order.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.workspace import scratch_scope

DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]

_PHASE_SETTINGS = {
    # Otherwise shuffle files remain until garbage collection, and disk usage accumulates across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Intermediate tables grow with the corpus, and a loop would accumulate one broadcast per join.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def document_key() -> list[Column]:
    """Return expressions for ``DOCUMENT_KEY_COLUMNS``. The version distinguishes texts that share an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("version"),
    ]


def identified_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY_COLUMNS`` and ``text`` for rows with a non-null id and text."""
    return docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        *document_key(), "text"
    )


def join_document_column(
    docs: DataFrame, lookup_df: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join one column on ``DOCUMENT_KEY_COLUMNS``. Return the joined DataFrame and the column's unique alias."""
    id_col, version_col, value_col = (
        f"{name}_{uuid.uuid4().hex[:8]}" for name in (*DOCUMENT_KEY_COLUMNS, column)
    )
    right_df = lookup_df.select(*DOCUMENT_KEY_COLUMNS, column).toDF(
        id_col, version_col, value_col
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        F.hash("text") == F.col(version_col)
    )
    return (
        docs.join(right_df.hint("merge"), join_condition, "left").drop(
            id_col, version_col
        ),
        value_col,
    )


@contextmanager
def phase(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` with config overrides for a multi-step job, restoring the session config on exit."""
    original_conf = {name: spark.conf.get(name) for name in _PHASE_SETTINGS}
    try:
        for name, value in _PHASE_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    release_freed_memory(spark)


def release_freed_memory(spark: SparkSession) -> None:
    """Trim the driver JVM's native heap, returning freed memory to the operating system.

    Planning many different steps causes heavy JIT compilation, and the C allocator retains the compiler's scratch
    memory: hundreds of megabytes that count against the container limit. This is a no-op on JVMs without the command.
    """
    java = spark._jvm.java.lang
    management = spark._jvm.javax.management
    args = spark.sparkContext._gateway.new_array(java.Object, 4)
    args[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    args[1] = "systemTrimNativeHeap"
    # Py4J can resolve this method only on the public interface, not on the implementing class.
    methods = java.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            java.management.ManagementFactory.getPlatformMBeanServer(), args
        )
