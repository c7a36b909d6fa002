"""Apply Python functions to Arrow batches while holding only a bounded slice of a partition in memory."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, starmap
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 2 << 20
_OUTPUT_BATCH_ROWS = 10_000


def map_rows(
    df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map each row with ``function(*row)``. Numeric arrays are passed as NumPy arrays."""
    arrow_schema = _prepare_workers_and_schema(df.sparkSession, schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _slice_batches(batches):
            yield from _to_batches(
                chain.from_iterable(starmap(function, _rows(chunk))), arrow_schema
            )

    return df.mapInArrow(transform, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[..., Iterable[tuple]],
    schema: str,
    tasks: int = 1,
) -> DataFrame:
    """Flat-map each group with ``function(key, rows)``. The caller must ensure that group sizes are bounded.

    Unlike ``applyInArrow``, this sends many small groups in one batch. The data is repartitioned across all cores and
    into at least ``tasks`` partitions, because the cost is dominated by Python time while Spark sizes partitions by bytes.
    """
    spark = df.sparkSession
    arrow_schema = _prepare_workers_and_schema(spark, schema)
    num_keys = len(keys)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            chain.from_iterable(map(_rows, _slice_batches(batches))),
            lambda row: row[:num_keys],
        )
        results = (
            function(key, [row[num_keys:] for row in rows]) for key, rows in groups
        )
        return _to_batches(chain.from_iterable(results), arrow_schema)

    keyed_df = df.select(
        *keys, *(column for column in df.columns if column not in keys)
    )
    partitioned_df = keyed_df.repartition(
        max(tasks, spark.sparkContext.defaultParallelism), *keys
    )
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(transform, schema)


def map_blocks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``function``, which returns output columns, to each block of about ``block_rows`` consecutive rows of a partition."""
    arrow_schema = _prepare_workers_and_schema(df.sparkSession, schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(function(block)), schema=arrow_schema)
            for block in _rebatch_by_rows(batches, block_rows)
        )

    return df.mapInArrow(transform, schema)


def map_slices(
    df: DataFrame, function: Callable[..., Sequence], schema: str, slice_bytes: int
) -> DataFrame:
    """Apply ``function(*columns)``, which returns output columns, to each slice of rows of up to about ``slice_bytes``."""
    arrow_schema = _prepare_workers_and_schema(df.sparkSession, schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(function(*chunk.columns)), schema=arrow_schema)
            for chunk in _slice_batches(batches, slice_bytes)
        )

    return df.mapInArrow(transform, schema)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., Sequence], result_type: str
) -> Callable[..., Column]:
    """Create a UDF that passes Arrow arrays to ``function``, which must return one value per row."""
    add_library_to_local_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), [str(index) for index in range(len(columns))]
        )
        results = [
            pa.array(function(*chunk.columns), arrow_type)
            for chunk in _slice_batches([batch])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, result_type)


def make_text_udf(
    spark: SparkSession, function: Callable[[str], object], result_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``function`` to each value of a string column."""
    return make_arrow_udf(
        spark, lambda texts: [function(text) for text in texts.to_pylist()], result_type
    )


def cells(column: pa.Array) -> list:
    """Convert an Arrow column to a Python list. Numeric arrays become NumPy views, with null arrays as empty views."""
    if not pa.types.is_list(column.type) or not pa.types.is_primitive(
        column.type.value_type
    ):
        can_use_numpy = not column.null_count and not pa.types.is_nested(column.type)
        return (
            column.to_numpy(zero_copy_only=False).tolist()
            if can_use_numpy
            else column.to_pylist()
        )
    values = column.flatten().to_numpy(zero_copy_only=False)
    end_offsets = column.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
    return [values[start:end] for start, end in zip([0, *end_offsets], end_offsets)]


def _prepare_workers_and_schema(spark: SparkSession, schema: str) -> pa.Schema:
    add_library_to_local_workers(spark)
    return to_arrow_schema(DataType.fromDDL(schema))


def add_library_to_local_workers(spark: SparkSession) -> None:
    """Add the library to the workers' ``PYTHONPATH`` in local mode. On a cluster, ship it with ``--py-files``."""
    sc = spark.sparkContext
    library_root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and library_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, library_root])
        )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_rows = max(1, batch.num_rows * slice_bytes // max(1, batch.nbytes))
        yield from (
            batch.slice(start, slice_rows)
            for start in range(0, batch.num_rows, slice_rows)
        )


def _rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for chunk in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, batch.num_rows, block_rows)
    ):
        buffer.append(chunk)
        buffered_rows += chunk.num_rows
        if buffered_rows >= block_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*map(cells, batch.columns))


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _OUTPUT_BATCH_ROWS):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.record_batch(columns, schema=schema)
