"""Jobs that load the eight sources into stored tables, in full or with a row limit for debugging."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from riskloom.functions.aggregates import ROW_COUNT
from riskloom.functions.sql import literal, quote
from riskloom.operators.columns import project
from riskloom.operators.profiling import control_totals, observe_totals
from riskloom.operators.reshaping import union_with_tag, union_all
from riskloom.operators.rollup import aggregate
from riskloom.operators.top_rows import limit_by_id
from riskloom.session import run_concurrently
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import DEBUG_ROWS, HISTORY_TABLES, SOURCE_SCHEMAS


def load_source_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the eight CSV sources into typed tables and return control totals for every stored column.

    All CSV headers are validated before anything is written, and a rerun overwrites the tables. ``output_dir`` can
    then serve as the source directory for the other batch jobs.
    """
    tables = Sources(spark, source_dir).tables(SOURCE_SCHEMAS)
    # Observe totals of the long, narrow history tables on write. Only the wide application tables are read back.
    observations = {name: Observation() for name in HISTORY_TABLES}
    tables |= {
        name: observe_totals(tables[name], observation)
        for name, observation in observations.items()
    }
    stored = Outputs(spark, output_dir).deliver_all(tables)
    return union_with_tag(
        {
            name: control_totals(table, observations.get(name))
            for name, table in stored.items()
        },
        "table_name",
    )


def scan_limit(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    rows: int = DEBUG_ROWS
) -> DataFrame:
    """Write the first ``rows`` rows of each source, ordered by its first id column, and return row counts per id."""
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)

    def write_subset(name: str) -> DataFrame:
        stored = outputs.deliver(name, limit_by_id(sources.table(name), rows))
        return project(
            stored, {"table_name": literal(name), "first_id": quote(stored.columns[0])}
        )

    ids = union_all(
        run_concurrently(
            spark, [partial(write_subset, name) for name in SOURCE_SCHEMAS]
        )
    )
    return aggregate(ids, ["table_name", "first_id"], {"n_rows": ROW_COUNT})
