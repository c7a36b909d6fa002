"""Select rows by metric, labels, tags and time."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import regex_full_match
from fleetmeter.functions.sql import all_of, any_of, literal
from fleetmeter.functions.times import ALL_TIME, TimeRange, bucket_start, from_micros

TagSelection = Mapping[str, Sequence[str]]


def select_series(
    samples: DataFrame,
    metric: str,
    matchers: Iterable[str] = (),
    span: TimeRange = ALL_TIME,
) -> DataFrame:
    """The samples of one metric that pass all label matchers and lie in the time range."""
    return samples.filter(
        all_of([f"metric = {literal(metric)}", span.holds("ts"), *matchers])
    )


def select_points(
    points: DataFrame, span: TimeRange = ALL_TIME, tags: TagSelection | None = None
) -> DataFrame:
    """The points in the time range whose every listed tag matches one of its patterns as a whole."""
    matched = (
        any_of(regex_full_match(tag, pattern) for pattern in patterns)
        for tag, patterns in (tags or {}).items()
    )
    return points.filter(all_of([span.holds("ts"), *matched]))


def select_periods(rows: DataFrame, span: TimeRange, seconds: float) -> DataFrame:
    """All rows of the epoch-aligned periods that start in the time range."""
    return rows.filter(
        all_of(
            [
                span.widened(after=seconds).holds("ts"),
                span.holds(bucket_start("ts", seconds)),
            ]
        )
    )


def time_extent(*tables: DataFrame) -> TimeRange:
    """From the least to the greatest ``ts`` of the tables; the epoch alone if they are empty. Runs a job."""
    times = reduce(DataFrame.union, (table.select("ts") for table in tables))
    least, greatest = times.selectExpr(
        "unix_micros(min(ts))", "unix_micros(max(ts))"
    ).first()
    return TimeRange(from_micros(least or 0), from_micros(greatest or 0))
