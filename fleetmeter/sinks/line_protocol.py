"""Export usage points as line protocol, the text format ingested by time-series databases such as InfluxDB."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import double_quote
from fleetmeter.functions.numbers import is_finite
from fleetmeter.functions.sql import with_columns_evaluated_once, literal
from fleetmeter.schemas import UsageLayout
from fleetmeter.sinks.tables import partition_overwrite_writer

# Field keys that existing dashboards expect and that are not valid column names.
_RENAMED_FIELDS = {
    "error_500_invocations": "500_error_invocations",
    "error_502_invocations": "502_error_invocations",
}

LINE_TYPES = {
    "line_head": "string",
    "ts": "timestamp",
    "measurement": "string",
    "epoch_ms": "bigint",
    "field_keys": "string",
    "line": "string",
}


def field_key(column: str) -> str:
    """Return the line protocol field key for a column. Pod fields use hyphens instead of underscores."""
    return (
        column.replace("_", "-")
        if column.startswith("pod")
        else _RENAMED_FIELDS.get(column, column)
    )


def escaped_measurement(layout: UsageLayout) -> str:
    """Return the table's measurement name, escaped for line protocol."""
    return re.sub("[, ]", r"\\\g<0>", layout.measurement)


def encode_lines(
    points_df: DataFrame, layout: UsageLayout, carry: Sequence[str] = ()
) -> DataFrame:
    """Encode each merged point as a ``line``, along with its ``line_head``, ``field_keys`` and ``epoch_ms``.

    The ``carry`` columns are passed through as the leading columns. Null and non-finite values are omitted, and
    points with no remaining fields are dropped.
    """
    tag_exprs = (f"concat('{tag}=', {_escape_tag_value(tag)})" for tag in layout.tags)
    value_exprs = {
        field_key(column): _escape_newlines(double_quote(column))
        for column in layout.texts
    }
    value_exprs.update(
        {
            field_key(field): f"IF({is_finite(field)}, {field}, NULL)"
            for field in layout.fields
        }
    )
    keys = sorted(value_exprs)
    pairs_sql = ", ".join(
        f"concat('{key}=', string({value_exprs[key]}))" for key in keys
    )
    head_expr = f"concat_ws(',', {literal(escaped_measurement(layout))}, {', '.join(tag_exprs)})"
    encoded_df = with_columns_evaluated_once(
        points_df, line_head=head_expr, pairs=f"array_compact(array({pairs_sql}))"
    )
    return encoded_df.filter("size(pairs) > 0").selectExpr(
        *carry,
        "line_head",
        "ts",
        f"{literal(layout.measurement)} AS measurement",
        "unix_millis(ts) AS epoch_ms",
        "concat_ws(',', transform(pairs, pair -> substring_index(pair, '=', 1))) AS field_keys",
        "concat_ws(' ', line_head, concat_ws(',', pairs), string(unix_millis(ts))) AS line",
    )


def write_lines(lines_df: DataFrame, path: str, measurements: Iterable[str]) -> None:
    """Replace the UTF-8 text files in ``<folder>/measurement=<name>`` for each of the measurements.

    Each folder gets a comment line, so that a measurement which has no points now loses its old export too.
    """
    names_sql = ", ".join(map(literal, measurements))
    comments_df = lines_df.sparkSession.sql(
        f"SELECT explode(array({names_sql})) AS measurement"
    ).selectExpr("measurement", "concat('# ', measurement) AS line")
    partition_overwrite_writer(
        lines_df.select("measurement", "line").union(comments_df), "measurement"
    ).text(path)


def _escape_newlines(expr: str) -> str:
    return rf"replace({expr}, '\n', '\\n')"


def _escape_tag_value(tag: str) -> str:
    return _escape_newlines(rf"regexp_replace(nullif({tag}, ''), '[, =]', r'\\$0')")
