"""Pre-scoring checks for feature drift between the training data and new applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import columns_except
from riskloom.operators.drift import compute_distribution_drift
from riskloom.plans.features.matrix import ROW_IDS, build_core_matrix
from riskloom.session import spread
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, LABEL, ORIGIN


def feature_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the missing values, mean and distribution of each core feature between train and test."""
    matrix = spread(build_core_matrix(Sources(spark, source_dir)), APPLICANT_ID)
    return compute_distribution_drift(
        matrix, columns_except(matrix, [*ROW_IDS, LABEL]), ORIGIN, ("train", "test")
    )
