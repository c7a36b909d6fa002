"""Staging of intermediate tables on shared storage, where they survive executor loss, and size-checked broadcasts."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fleetmeter.folders import Folder
from fleetmeter.session import new_scratch_dir

BROADCAST_VALUES_SETTING = "spark.fleetmeter.broadcastValues"
_DEFAULT_BROADCAST_VALUES = 1_000_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Save = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Save]:
    """Yield a function that writes a DataFrame and reads it back. The staged tables are deleted on exit."""
    with Folder.temporary(spark, purpose) as temp_dir:
        table_ids = itertools.count()
        yield lambda df: _write_and_read(df, f"{temp_dir}/{next(table_ids)}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result into a new folder under ``spark.checkpoint.dir`` and read it back."""
    return _write_and_read(df, new_scratch_dir(df.sparkSession, purpose))


def broadcast_if_small(df: DataFrame, array_size_expr: str = "0") -> DataFrame:
    """Add a broadcast hint to a materialised numeric table if it is small enough; otherwise its joins shuffle.

    ``array_size_expr`` is a SQL expression for the number of values in a row's arrays. The limit is one million values
    in total, unless the session sets ``spark.fleetmeter.broadcastValues``.
    """
    limit = int(
        df.sparkSession.conf.get(
            BROADCAST_VALUES_SETTING, str(_DEFAULT_BROADCAST_VALUES)
        )
    )
    (num_values,) = df.selectExpr(
        f"coalesce(sum({len(df.columns)} + {array_size_expr}), 0)"
    ).first()
    return broadcast(df) if num_values <= limit else df


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back, cleaning up shuffle files eagerly since they are not needed after the write."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
