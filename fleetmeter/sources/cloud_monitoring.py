"""Decode Cloud Monitoring responses for Google Cloud Functions."""

from pyspark.sql import DataFrame

from fleetmeter.functions.numbers import parse_number
from fleetmeter.functions.times import bucket_start, parse_instant
from fleetmeter.sources.responses import BodyFormat, parse_responses

_POINT_SCHEMA = (
    "struct<interval: struct<start_time: string>, "
    "value: struct<int64_value: string, distribution_value: struct<count: string, mean: string>>>"
)
_TYPED_POINT_EXPR = (
    f"struct({parse_instant('point.`interval`.start_time')} AS started, "
    "try_cast(point.value.int64_value AS bigint) AS int_value, "
    "try_cast(point.value.distribution_value.count AS bigint) AS dist_count, "
    f"{parse_number('point.value.distribution_value.mean')} AS dist_mean)"
)
SERIES_BODY_FORMAT = BodyFormat(
    "gcf_payloads",
    "time_series: array<struct<resource: struct<labels: struct<function_name: string, region: string>>, "
    f"metric: struct<labels: struct<memory: string>>, points: array<{_POINT_SCHEMA}>>>",
    "time_series",
    "time_series",
    "transform(document.time_series, series -> struct(series.resource.labels AS owner, "
    f"{parse_number('series.metric.labels.memory')} AS memory, "
    f"transform(series.points, point -> {_TYPED_POINT_EXPR}) AS points))",
)


def scan_gcf_series(responses: DataFrame) -> DataFrame:
    """Return one row per integer or distribution point. ``ts`` is the interval start, truncated to the second."""
    series = parse_responses(responses, SERIES_BODY_FORMAT).selectExpr(
        "response_id",
        "poll_id",
        "cluster_name",
        "field",
        f"posexplode({SERIES_BODY_FORMAT.column}) AS (series_pos, series)",
    )
    points = series.selectExpr(
        "* EXCEPT (series)",
        "series.owner.*",
        "series.memory",
        "posexplode(series.points) AS (point_pos, point)",
    )
    return points.filter("point.started IS NOT NULL").selectExpr(
        "* EXCEPT (point)",
        f"{bucket_start('point.started', 1)} AS ts",
        "point.int_value",
        "point.dist_count",
        "point.dist_mean",
    )
