"""Decode Prometheus query responses. Response columns, such as ``poll_id``, are preserved."""

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import series_key
from fleetmeter.functions.naming import NAMING_LABELS
from fleetmeter.functions.numbers import parse_number
from fleetmeter.functions.sql import assign, is_in
from fleetmeter.functions.times import parse_epoch_seconds
from fleetmeter.sources.responses import BodyFormat, parse_responses


def _build_body_format(
    source: str, column: str, points_ddl: str, pairs: str, labels: str = "series.metric"
) -> BodyFormat:
    """Build a Prometheus body format. Points are [epoch seconds, "number"] pairs, with both elements read as strings."""
    seconds = f"transform({pairs}, pair -> try_cast(get(pair, 0) AS double))"
    timestamps = f"transform({seconds}, second -> {parse_epoch_seconds('second')})"
    values = f"transform({pairs}, pair -> {parse_number('get(pair, 1)')})"
    return BodyFormat(
        source,
        f"data: struct<result: array<struct<metric: map<string,string>, {points_ddl}>>>",
        "data.result",
        column,
        f"transform(document.data.result, series -> struct({labels} AS labels, {timestamps} AS times, {values} AS numbers))",
    )


_RANGE_FORMAT_ARGS = (
    "range_payloads",
    "range_series",
    "values: array<array<string>>",
    "series.values",
)
RANGE_BODY_FORMAT = _build_body_format(*_RANGE_FORMAT_ARGS)
# Labels make up most of a response body, so keep only the few that the usage tables need.
NAMED_RANGE_BODY_FORMAT = _build_body_format(
    *_RANGE_FORMAT_ARGS,
    f"map_filter(series.metric, (name, text) -> {is_in('name', NAMING_LABELS)})",
)
INSTANT_BODY_FORMAT = _build_body_format(
    "instant_payloads", "instant_series", "value: array<string>", "array(series.value)"
)


def range_series(
    responses: DataFrame, body: BodyFormat = RANGE_BODY_FORMAT, **response_exprs: str
) -> DataFrame:
    """Return one row per series of each response, with ``series_pos``, ``labels``, ``times`` and ``numbers``.

    ``response_exprs`` adds columns computed from all series of a response, which are available in ``body.column``.
    """
    parsed_df = assign(parse_responses(responses, body), **response_exprs).drop(
        "status", "outcome", "rejected_body"
    )
    series = parsed_df.selectExpr(
        f"* EXCEPT ({body.column})",
        f"posexplode({body.column}) AS (series_pos, series)",
    )
    return series.selectExpr("* EXCEPT (series)", "series.*")


def explode_series_points(series: DataFrame) -> DataFrame:
    """Explode series into ``point_pos``, ``ts`` and ``value``. Drops null timestamps but keeps null values."""
    exploded_df = series.selectExpr(
        "* EXCEPT (times)", "posexplode(times) AS (point_pos, ts)"
    )
    return exploded_df.filter("ts IS NOT NULL").selectExpr(
        "* EXCEPT (numbers)", "get(numbers, point_pos) AS value"
    )


def scan_range_payloads(responses: DataFrame) -> DataFrame:
    """Return one row per point of each usable range response."""
    return explode_series_points(
        assign(range_series(responses), series_key=series_key())
    )


def scan_instant_payloads(responses: DataFrame) -> DataFrame:
    """Return one row per series of each usable instant response, with its evaluation timestamp."""
    return explode_series_points(
        assign(range_series(responses, INSTANT_BODY_FORMAT), series_key=series_key())
    ).drop("point_pos")
