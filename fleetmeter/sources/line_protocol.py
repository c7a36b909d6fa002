"""Read the line-protocol dump of a time-series store, with timestamps in epoch milliseconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.numbers import parse_number
from fleetmeter.functions.sql import (
    assign,
    bind,
    with_columns_evaluated_once,
    literal,
    named,
    is_in,
    case_when,
)
from fleetmeter.schemas import UsageLayout
from fleetmeter.sinks.line_protocol import escaped_measurement, field_key

_NAME_PATTERN = r"(?:[^ ,=\\]++|\\[ ,=]?+)++"
_VALUE_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^ ,"]++'
_HEAD_PATTERN = rf"(?:[^ ,\\]++|\\[ ,]?+)++(?:,{_NAME_PATTERN}={_NAME_PATTERN})*+"
_LINE_PATTERN = rf"(?s)^({_HEAD_PATTERN})(?: ((?:{_NAME_PATTERN}=(?:{_VALUE_PATTERN})(?:,|(?= |$)))++))?+(?: (-?\d++))?+ *+$"
# The last millisecond of the year 9999.
_MAX_EPOCH_MILLIS = 253_402_300_799_999
_EXTRA_FIELDS_REASON = "extra_fields"


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read text files into a ``line`` column. Only a trailing carriage return is stripped."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr(r"regexp_replace(value, r'\r\z', '') AS line")


def parse_lines(lines: DataFrame, layouts: Sequence[UsageLayout]) -> DataFrame:
    """Parse each ``line`` into ``measurement``, ``tags``, ``fields`` and ``ts``, with a ``reason`` for invalid lines.

    Rejection reasons are ``unreadable``, ``no_fields``, ``no_time``, ``unknown_measurement``, ``unknown_fields`` (no
    known field) and ``bad_value``. A line with both known and unknown fields is flagged ``extra_fields``, but its
    known fields are still used. Blank lines and comments are skipped, and unknown tags are ignored.
    """
    data_lines = lines.filter(r"NOT line RLIKE r'^\s*(#|$)'")
    part_exprs = {
        name: f"regexp_extract(line, r'{_LINE_PATTERN}', {n})"
        for n, name in enumerate(("head", "pairs", "millis"), 1)
    }
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(data_lines, **part_exprs),
        measurement=r"regexp_extract(head, r'^(?:[^,\\]++|\\,?+)++', 0)",
        tags=_parse_key_values(
            "head", f",({_NAME_PATTERN})=({_NAME_PATTERN})", _unescape_tag("text")
        ),
        fields=_parse_key_values(
            "pairs",
            f"({_NAME_PATTERN})=({_VALUE_PATTERN})",
            _unquote_string("text"),
            _parse_number("text"),
        ),
        ts=bind("n", "try_cast(millis AS bigint)", _millis_to_timestamp("n")),
    )

    def has_field(condition: str) -> str:
        predicates = {}
        for layout in layouts:
            is_numeric, is_text = (
                is_in("f.key", map(field_key, names))
                for names in (layout.fields, layout.texts)
            )
            predicates[escaped_measurement(layout)] = (
                f"exists(fields, f -> {condition.format(is_numeric, is_text)})"
            )
        return case_when("measurement", predicates)

    reason_conditions = {
        "unreadable": "head = ''",
        "no_fields": "pairs = ''",
        "no_time": "ts IS NULL",
        "unknown_measurement": f"NOT {is_in('measurement', map(escaped_measurement, layouts))}",
        "unknown_fields": f"NOT {has_field('{} OR {}')}",
        "bad_value": has_field("{} AND f.number IS NULL OR {} AND f.text IS NULL"),
        _EXTRA_FIELDS_REASON: has_field("NOT ({} OR {})"),
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reason_conditions.items()
    )
    return assign(parsed_df, reason=f"CASE {when_clauses} END").drop(*part_exprs)


def merge_parsed_points(parsed_df: DataFrame, layout: UsageLayout) -> DataFrame:
    """Merge a table's valid lines into one row per point.

    Missing tags default to an empty string, and conflicting values resolve to the maximum.
    """
    valid_df = parsed_df.filter(f"reason IS NULL OR reason = '{_EXTRA_FIELDS_REASON}'")
    measurement_df = valid_df.filter(
        f"measurement = {literal(escaped_measurement(layout))}"
    )
    tag_exprs = (
        f"coalesce(array_max(filter(tags, t -> t.key = '{tag}').text), '') AS {tag}"
        for tag in layout.tags
    )
    value_columns = {
        **dict.fromkeys(layout.texts, "text"),
        **dict.fromkeys(layout.fields, "number"),
    }
    agg_exprs = {
        name: f"max({column}) FILTER (WHERE key = '{field_key(name)}')"
        for name, column in value_columns.items()
    }
    return (
        measurement_df.selectExpr(*tag_exprs, "ts", "inline(fields)")
        .groupBy(*layout.key)
        .agg(*named(**agg_exprs))
    )


def _parse_key_values(
    column: str, pattern: str, text_expr: str, number_expr: str = "double(NULL)"
) -> str:
    keys, values = (
        f"regexp_extract_all({column}, r'(?s){pattern}', {group})" for group in (1, 2)
    )
    return f"zip_with({keys}, {values}, (key, text) -> struct(key AS key, {text_expr} AS text, {number_expr} AS number))"


def _unescape_tag(text: str) -> str:
    return rf"replace(regexp_replace({text}, r'\\([ ,=])', '$1'), r'\n', '\n')"


def _unquote_string(text: str) -> str:
    """Build a SQL expression that unquotes and unescapes a string, yielding null if it is not quoted.

    Splitting on escaped backslashes prevents them from starting another escape sequence.
    """
    segments = rf"split(substring({text}, 2, length({text}) - 2), r'\\\\')"
    unescaped = rf"""array_join(transform({segments}, piece -> replace(replace(piece, r'\"', '"'), r'\n', '\n')), '\\')"""
    return f"""IF(startswith({text}, '"'), {unescaped}, NULL)"""


def _parse_number(text: str) -> str:
    """Build a SQL expression that parses a number, stripping the ``i`` or ``u`` suffix from integers."""
    return bind(
        "digits",
        rf"regexp_replace({text}, r'(?<=\d)[iu]$', '')",
        parse_number("digits"),
    )


def _millis_to_timestamp(millis: str) -> str:
    return f"IF({millis} BETWEEN -{_MAX_EPOCH_MILLIS}L AND {_MAX_EPOCH_MILLIS}L, timestamp_millis({millis}), NULL)"
