"""Persist fitted models as numbered versions in a folder, so that scoring can run separately from training."""

import json

from pyspark.sql import SparkSession

from fleetmeter.folders import Folder
from fleetmeter.functions.sql import literal


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the output path for the next version of a model."""
    return f"{folder}/version={max(Folder(spark, folder).partitions('version'), default=0) + 1}"


def latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest fully written version, identified by its ``_SUCCESS`` marker."""
    for version in reversed(Folder(spark, folder).partitions("version")):
        if Folder(spark, f"{folder}/version={version}/_SUCCESS").exists():
            return f"{folder}/version={version}"
    raise FileNotFoundError(f"no model has been saved in {folder}")


def save_parameters(spark: SparkSession, folder: str, parameters: dict) -> None:
    """Save a small model's parameters as a single JSON document."""
    spark.range(1, numPartitions=1).selectExpr(
        literal(json.dumps(parameters))
    ).write.text(next_version_path(spark, folder))


def load_parameters(spark: SparkSession, folder: str) -> dict:
    """Load the latest parameters saved by ``save_parameters``."""
    return json.loads(spark.read.text(latest_version_path(spark, folder)).first().value)
