"""Decode CloudWatch metric and log responses for AWS Lambda functions."""

from pyspark.sql import DataFrame

from fleetmeter.functions.numbers import parse_number
from fleetmeter.functions.sql import bind
from fleetmeter.functions.times import parse_instant
from fleetmeter.sources.responses import POLL_KEYS, BodyFormat, parse_responses

# Maps each invocation report column to its source log field.
REPORT_FIELDS = {
    "ts": "@timestamp",
    "billed_duration": "@billedDuration",
    "pods_mem_sum_bytes": "@maxMemoryUsed",
    "pods_mem_limits": "@memorySize",
}
REPORT_VALUE_FIELDS = ("billed_duration", "pods_mem_sum_bytes", "pods_mem_limits")
IS_REPORT = "line.ts IS NOT NULL AND line.billed_duration != 0"


def _parse_log_line_expr() -> str:
    """Build the SQL expression that parses a log line's field/value pairs into a report struct.

    Each pair maps to the first report field that its name contains. If several map to one field, the last is used.
    """
    when_clauses = " ".join(
        f"WHEN contains(name, '{field}') THEN '{column}'"
        for column, field in REPORT_FIELDS.items()
    )
    text_exprs = (
        f"try_element_at(pairs, -int(nullif(array_position(targets, '{column}'), 0))).value AS {column}"
        for column in REPORT_FIELDS
    )
    reversed_targets = (
        f"reverse(transform(pairs.field, name -> CASE {when_clauses} END))"
    )
    text_struct = bind("targets", reversed_targets, f"struct({', '.join(text_exprs)})")
    number_exprs = ", ".join(
        f"{parse_number(f'text.{column}')} AS {column}"
        for column in REPORT_VALUE_FIELDS
    )
    return bind(
        "text", text_struct, f"struct({parse_instant('text.ts')} AS ts, {number_exprs})"
    )


# Labels have the form ``<rank> - <function>``, so the function name is the last token.
METRICS_BODY_FORMAT = BodyFormat(
    "lambda_metric_payloads",
    "MetricDataResults: array<struct<Label: string, Timestamps: array<string>, Values: array<string>>>",
    "MetricDataResults",
    "metric_series",
    "transform(document.MetricDataResults, series -> struct(substring_index(series.Label, ' ', -1) AS function_name, "
    f"transform(series.Timestamps, text -> {parse_instant('text')}) AS times, "
    f"transform(series.Values, text -> {parse_number('text')}) AS numbers))",
)
LOGS_BODY_FORMAT = BodyFormat(
    "lambda_log_payloads",
    "status: string, results: array<array<struct<field: string, value: string>>>",
    "results",
    "log_lines",
    f"IF(document.status <=> 'Running', NULL, transform(document.results, pairs -> {_parse_log_line_expr()}))",
)


def scan_lambda_metrics(responses: DataFrame) -> DataFrame:
    """Return one row per valid timestamp of each metric series, with the value at the same index."""
    series = parse_responses(responses, METRICS_BODY_FORMAT).selectExpr(
        "response_id",
        "poll_id",
        "cluster_name",
        "field",
        f"posexplode({METRICS_BODY_FORMAT.column}) AS (series_pos, series)",
    )
    exploded_df = series.selectExpr(
        "* EXCEPT (series)",
        "series.function_name",
        "series.numbers",
        "posexplode(series.times) AS (point_pos, ts)",
    )
    points = exploded_df.filter("function_name IS NOT NULL AND ts IS NOT NULL")
    return points.selectExpr("* EXCEPT (numbers)", "get(numbers, point_pos) AS value")


def scan_lambda_logs(responses: DataFrame) -> DataFrame:
    """Parse and deduplicate log responses and return their invocation reports."""
    return extract_log_reports(parse_responses(responses, LOGS_BODY_FORMAT))


def extract_log_reports(parsed_df: DataFrame) -> DataFrame:
    """Return one row per invocation report in the parsed responses of finished log queries. Supports streaming.

    Lines without a timestamp or a nonzero billed duration are not reports.
    """
    response_columns = (
        "response_id",
        "poll_id",
        "cluster_name",
        "function_name",
        "polled_at",
    )
    lines = parsed_df.selectExpr(
        *response_columns,
        f"posexplode({LOGS_BODY_FORMAT.column}) AS (record_pos, line)",
    )
    return lines.filter(IS_REPORT).select(*response_columns, "record_pos", "line.*")


def extract_lambda_series(parsed_df: DataFrame) -> DataFrame:
    """Normalize parsed metric and log responses to per-poll series: ``function_name``, ``field``, ``times``, ``numbers``.

    The reports in a log response produce one series for each of ``REPORT_VALUE_FIELDS``.
    """
    metric_series = f"transform({METRICS_BODY_FORMAT.column}, s -> struct(s.function_name, field, s.times, s.numbers))"
    structs = (
        f"struct(function_name, '{name}' AS field, r.ts AS times, r.{name} AS numbers)"
        for name in REPORT_VALUE_FIELDS
    )
    log_series = bind(
        "r",
        f"filter({LOGS_BODY_FORMAT.column}, line -> {IS_REPORT})",
        f"array({', '.join(structs)})",
    )
    return parsed_df.selectExpr(
        *POLL_KEYS, f"inline(coalesce({metric_series}, {log_series}))"
    ).filter("function_name IS NOT NULL")
