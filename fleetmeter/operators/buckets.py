"""Downsample points to per-bucket means and fill in missing time buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import any_of, assign, named
from fleetmeter.functions.times import (
    TimeRange,
    bucket_start,
    floor_micros,
    micros_literal,
    to_micros,
)

# Gaps are exploded in chunks, so that even one spanning decades never creates a large array.
_BUCKETS_PER_CHUNK = 4096


def bucket_means(
    points: DataFrame,
    fields: Sequence[str],
    group_cols: Sequence[str],
    seconds: float,
    **extra: str,
) -> DataFrame:
    """Average each field by ``bucket`` and ``group_cols``, ignoring points whose fields are all null.

    Buckets are aligned to the epoch and labelled by their start time. Keyword arguments define additional aggregates.
    """
    non_null_df = points.filter(any_of(f"{field} IS NOT NULL" for field in fields))
    grouped = non_null_df.groupBy(
        *group_cols, *named(bucket=bucket_start("ts", seconds))
    )
    return grouped.agg(*named(**{field: f"avg({field})" for field in fields}, **extra))


def fill_null_buckets(
    means: DataFrame, group_cols: Sequence[str], seconds: float, span: TimeRange
) -> DataFrame:
    """Return a row for every series and bucket that overlaps ``span``, with null values for missing buckets.

    Each row generates the missing buckets up to the next row, which avoids joining a calendar table. A series has
    at most one row per bucket, regardless of how many points were aggregated.
    """
    if span.start is None or span.end is None:
        raise ValueError("empty buckets can only be filled in a range with both ends")
    first_bucket, last_bucket = (
        floor_micros(f"{to_micros(bound)}L", seconds)
        for bound in (span.start, span.end)
    )
    bucket_micros = "unix_micros(bucket)"
    width = micros_literal(seconds)
    window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY bucket)"
    ranges_df = assign(
        means.filter(f"{bucket_micros} BETWEEN {first_bucket} AND {last_bucket}"),
        covers_from=f"IF(lag(bucket) {window} IS NULL, {first_bucket}, {bucket_micros})",
        covers_to=f"coalesce(lead({bucket_micros}) {window} - {width}, {last_bucket})",
    )
    chunk_width = f"{_BUCKETS_PER_CHUNK} * {width}"
    chunks_df = ranges_df.selectExpr(
        "*", f"explode(sequence(covers_from, covers_to, {chunk_width})) AS stretch"
    )
    chunk_end = f"least(stretch + {chunk_width} - {width}, covers_to)"
    buckets_df = chunks_df.selectExpr(
        "*", f"explode(sequence(stretch, {chunk_end}, {width})) AS slot"
    )
    value_exprs = (
        f"IF(slot = {bucket_micros}, {name}, NULL) AS {name}"
        for name in means.columns
        if name not in (*group_cols, "bucket")
    )
    return buckets_df.selectExpr(
        *group_cols, "timestamp_micros(slot) AS bucket", *value_exprs
    )
