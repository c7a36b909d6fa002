"""Read usage points by merging the agents' write logs directly from an input folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.operators.merge import upsert_points
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE
from fleetmeter.sources.tables import read_table


def read_function_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the function writes into one row per cluster, function and timestamp."""
    return upsert_points(read_table(spark, data_dir, "function_writes"), FUNCTIONS)


def read_system_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the system writes into one row per cluster and timestamp."""
    return upsert_points(read_table(spark, data_dir, "system_writes"), INFRASTRUCTURE)
