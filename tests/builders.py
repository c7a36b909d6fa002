"""Builders for small synthetic input tables. Times are given as seconds after ``BASE_TIMESTAMP``."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmeter.schemas import INPUT_SCHEMAS
from fleetmeter.sources.responses import union_responses
from fleetmeter.sources.tables import table_path

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

CLUSTERS = [
    {"cluster_name": "faas", "cluster_type": "OPENFAAS", "power_collection": "True"},
    {
        "cluster_name": "unmetered",
        "cluster_type": "OPENFAAS",
        "power_collection": "true",
    },
    {"cluster_name": "whisk", "cluster_type": "OPENWHISK"},
    {"cluster_name": "aws", "cluster_type": "AWS"},
    {"cluster_name": "gcf", "cluster_type": "GCF"},
    {"cluster_name": "misspelt", "cluster_type": "openfaas"},
]

_response_ids = count()


def at(seconds: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` plus the given number of seconds."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    timestamp_columns = [
        field.name for field in arrow_schema if pa.types.is_timestamp(field.type)
    ]
    converted_records = [
        {
            **record,
            **{name: at(record[name]) for name in timestamp_columns if name in record},
        }
        for record in records
    ]
    return pa.Table.from_pylist(converted_records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(INPUT_SCHEMAS.get(schema, schema), rows)
    )


def write_input_tables(data_dir: Path, **tables: list) -> str:
    """Append one Parquet file to each named input table under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / ".incoming"
        pq.write_table(_to_arrow_table(INPUT_SCHEMAS[name], rows), temp_path)
        temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def create_stacked_responses(spark: SparkSession, **tables: list) -> DataFrame:
    """Create the named response tables and union them into one DataFrame."""
    return union_responses(lambda name: create_df(spark, name, tables[name]), tables)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns as sorted tuples, with timestamps as offsets in seconds and doubles rounded to nine decimals."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return (value - BASE_TIMESTAMP).total_seconds()
        return round(value, 9) if isinstance(value, float) else value

    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def series(
    metric: str, points: dict, cluster: str = "faas", delay: float = 1, **labels: str
) -> list[dict]:
    """Build the raw samples of one time series from a mapping of time to value."""
    return [
        {
            "cluster_name": cluster,
            "metric": metric,
            "labels": labels,
            "ts": t,
            "value": v,
            "received_at": t + delay,
        }
        for t, v in points.items()
    ]


def response(cluster: str, poll: int, body, **columns) -> dict:
    """Build a raw response row, serializing a dict body as JSON. Polls are 30 seconds apart."""
    body_text = json.dumps(body) if isinstance(body, dict) else body
    metadata = {
        "response_id": next(_response_ids),
        "poll_id": poll,
        "cluster_name": cluster,
        "polled_at": 30 * poll,
    }
    return {**metadata, "status": 200, "body": body_text, **columns}


def range_response(
    cluster: str, poll: int, field: str, *results: tuple[dict, dict], **columns
) -> dict:
    """Build a range query response with one series per (labels, points) pair."""
    result = [
        {
            "metric": labels,
            "values": [[at(t).timestamp(), str(v)] for t, v in points.items()],
        }
        for labels, points in results
    ]
    request_columns = {"category": "function_usage", "field": field, **columns}
    return response(cluster, poll, {"data": {"result": result}}, **request_columns)


def system_response(
    cluster: str, poll: int, field: str, *results: tuple[dict, dict], **columns
) -> dict:
    """Build a range query response for a cluster's infrastructure metrics."""
    return range_response(
        cluster, poll, field, *results, category="system_usage", **columns
    )


def metric_response(poll: int, field: str, points_by_function: dict[str, dict]) -> dict:
    """Build an AWS metric response with each function's data points."""
    results = [
        {
            "Label": f"1 - {name}",
            "Timestamps": [at(t).isoformat() for t in points],
            "Values": list(points.values()),
        }
        for name, points in points_by_function.items()
    ]
    return response("aws", poll, {"MetricDataResults": results}, field=field)


def log_report_fields(seconds: float, billed_duration, used=64, size=128) -> list[dict]:
    """Build the field/value pairs of one invocation report."""
    timestamp = f"{at(seconds):%Y-%m-%d %H:%M:%S.%f}"[:-3]
    fields = {
        "@timestamp": timestamp,
        "@billedDuration": billed_duration,
        "@maxMemoryUsed": used,
        "@memorySize": size,
    }
    return [
        {"field": name, "value": str(value)}
        for name, value in fields.items()
        if value is not None
    ]


def log_response(
    poll: int, function: str, *log_records: list[dict], search: str = "Complete"
) -> dict:
    """Build an AWS log query response. ``search`` is the query status."""
    return response(
        "aws",
        poll,
        {"status": search, "results": list(log_records)},
        function_name=function,
    )


def observation(
    invocation_id: int,
    function: str,
    metric: str,
    seconds: float,
    value: float,
    delay: float = 1,
) -> tuple:
    """Build a raw AWS observation row."""
    return invocation_id, "aws", function, metric, seconds, value, seconds + delay


def write(
    seq: int, seconds: float, cluster: str = "faas", function: str = "f", **columns
) -> dict:
    """Build a row for either write log table."""
    key = {"ts": seconds, "cluster_name": cluster, "function_name": function}
    return {
        "write_seq": seq,
        "written_at": seconds,
        **key,
        "measurement_category": "usage",
        **columns,
    }
