import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import make_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a source directory populated with edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())
