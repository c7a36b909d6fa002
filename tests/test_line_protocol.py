"""Tests for line-protocol import and export, using an independent parser to verify exported lines."""

import re
from pathlib import Path

from fleetmeter.functions.times import to_micros
from fleetmeter.jobs.exchange import (
    export_line_protocol,
    import_line_protocol,
    rejected_lines,
)
from fleetmeter.operators.merge import upsert_points
from fleetmeter.queries import stored, stored_sql
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE, UsageLayout
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sources.line_protocol import read_dump
from tests.builders import NAN, create_df, values, write
from tests.compare import run_sql

LINE_PATTERN = re.compile(
    r"(?P<head>(?P<measurement>\w+)(?P<tags>(?:\\.|[^ ])*)) (?P<fields>.+) (?P<millis>-?\d+)"
)
TAG_PATTERN = re.compile(r",(\w+)=((?:\\.|[^,])+)")
FIELD_PATTERN = re.compile(r'([\w-]+)=(?:"((?:\\.|[^"\\])*)"|([^,]+))')


def parse_line(line: str) -> dict:
    match = LINE_PATTERN.fullmatch(line)
    point = {"measurement": match["measurement"], "ts": int(match["millis"])}
    point |= {
        tag: re.sub(r"\\([, =])", r"\1", value)
        for tag, value in TAG_PATTERN.findall(match["tags"])
    }
    for key, text, number in FIELD_PATTERN.findall(match["fields"]):
        column = re.sub(r"^(\d+)_error", r"error_\1", key).replace("-", "_")
        point[column] = float(number) if number else re.sub(r"\\(.)", r"\1", text)
    return point


def to_expected_point(row: dict, layout: UsageLayout) -> dict:
    """Convert a table row to the point that ``parse_line`` should return for its exported line."""
    row = row | {"measurement": layout.measurement, "ts": to_micros(row["ts"]) // 1000}
    row |= {tag: row[tag] or None for tag in layout.tags}
    return {name: value for name, value in row.items() if value is not None}


def read_exported_lines(export_dir: Path) -> list[str]:
    lines = (
        line
        for file in export_dir.glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    )
    return sorted(line for line in lines if not line.startswith("#"))


def test_export_round_trips_all_stored_values(spark, data_dir):
    expected = set()
    for layout, sql in (
        (FUNCTIONS, stored_sql.FUNCTION_POINTS),
        (INFRASTRUCTURE, stored_sql.SYSTEM_POINTS),
    ):
        expected |= {
            frozenset(to_expected_point(row, layout).items())
            for row in run_sql(data_dir, sql).to_pylist()
        }
    rows = stored.export_line_protocol(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {frozenset(parse_line(row.line).items()) for row in rows} == expected
    for row in rows:
        match = LINE_PATTERN.fullmatch(row.line)
        keys = [key for key, _, _ in FIELD_PATTERN.findall(match["fields"])]
        assert keys == sorted(keys)
        assert (row.line_head, row.field_keys, row.epoch_ms) == (
            match["head"],
            ",".join(keys),
            int(match["millis"]),
        )


def test_export_escapes_special_characters_and_overwrites_on_rerun(spark, tmp_path):
    def export(*writes):
        points_df = upsert_points(
            create_df(spark, "function_writes", writes), FUNCTIONS
        )
        return export_line_protocol({FUNCTIONS: points_df}, str(tmp_path))

    fields = {
        "region": 'q"\\\n=é',
        "pods_cpu_sum": 1e-7,
        "error_500_invocations": 2,
        "replicas": NAN,
    }
    lines_df = export(
        write(1, -0.0005, "a b,c=d\n", "", **fields),
        write(1, 0, measurement_category=None),
    )
    expected = (
        r"functions_usage_table,cluster_name=a\ b\,c\=d\n 500_error_invocations=2.0,"
        r'measurement_category="usage",pods-cpu-sum=1.0E-7,region="q\"\\\n=é" 1704067199999'
    )
    partition_dir = tmp_path / "measurement=functions_usage_table"
    assert values(lines_df, "line") == [(expected,)]
    assert read_exported_lines(partition_dir) == [expected]
    export()
    assert read_exported_lines(partition_dir) == []


def test_latest_incremental_line_per_point_matches_full_export(spark, data_dir):
    cycles_df = stored.incremental_export(spark, data_dir)
    latest = {
        (head, ts): line
        for _, head, ts, line in values(
            cycles_df, "cycle_start", "line_head", "ts", "line"
        )
    }
    assert sorted(latest.values()) == [
        line for (line,) in values(stored.export_line_protocol(spark, data_dir), "line")
    ]
    assert cycles_df.count() > len(latest)


def test_round_trip_preserves_carriage_returns_except_in_line_endings(spark, tmp_path):
    writes_df = create_df(
        spark,
        "function_writes",
        [write(1, 0, function="a\rb", region="x\ry", replicas=1)],
    )
    export_line_protocol(
        {FUNCTIONS: upsert_points(writes_df, FUNCTIONS)}, str(tmp_path / "dump")
    )
    (tmp_path / "dump" / "more.txt").write_bytes(
        b"functions_usage_table,function_name=c replicas=2 1704067200000\r\n"
    )
    table = UsageTable(spark, str(tmp_path / "table"), FUNCTIONS)
    import_line_protocol(
        read_dump(spark, str(tmp_path / "dump")), [table], str(tmp_path / "rejected")
    )
    assert values(table.read(), "function_name", "region", "replicas") == [
        ("a\rb", "x\ry", 1),
        ("c", None, 2),
    ]


def test_import_upserts_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic line-protocol dump.
    valid_lines = [
        r"my\ usage,function_name=f\=1,cluster_name=a\ b\,é\n,host=x "
        r'region="q\" ,=\\n\n",pods-cpu-sum=1e-7 1704067200001',
        r"my\ usage,cluster_name=c replicas=2i,500_error_invocations=-1.5,colour=true 1704067200000",
        r"my\ usage,cluster_name=c replicas=10 1704067200000",
        r"my\ usage,cluster_name=c replicas=3 1704067200000",
        'infra_usage_table,cluster_name=c node="n",avg_cpu_user=0.5 1704067260000',
        "# a comment",
        "",
    ]
    invalid_lines = {
        "infra_usage_table,cluster_name=c": "no_fields",
        "infra_usage_table,cluster_name=c 1704067200000": "no_fields",
        "infra_usage_table avg_cpu_user=1": "no_time",
        "infra_usage_table avg_cpu_user=1 1704067200000000000": "no_time",
        'infra_usage_table node="open 1': "unreadable",
        "infra_usage_table avg_cpu_user=NaN 1": "bad_value",
        "infra_usage_table node=7 1": "bad_value",
        "infra_usage_table replicas=1 1": "unknown_fields",
        "weather degrees=1 1": "unknown_measurement",
    }
    layouts = (FUNCTIONS.named("my usage"), INFRASTRUCTURE)
    quarantine_dir = str(tmp_path / "rejected")
    functions, system = tables = [
        UsageTable(spark, str(tmp_path / layout.place), layout) for layout in layouts
    ]
    dump_df = create_df(
        spark, "text string", [(line,) for line in (*valid_lines, *invalid_lines)]
    )
    for _ in range(2):
        import_line_protocol(dump_df, tables, quarantine_dir)
    assert values(
        functions.read(),
        *FUNCTIONS.key,
        "region",
        "pods_cpu_sum",
        "replicas",
        "error_500_invocations"
    ) == [
        ("a b,é\n", "f=1", 0.001, 'q" ,=\\n\n', 1e-7, None, None),
        ("c", "", 0, None, None, 10, -1.5),
    ]
    assert values(system.read(), "cluster_name", "ts", "node", "avg_cpu_user") == [
        ("c", 60, "n", 0.5)
    ]
    assert values(rejected_lines(spark, quarantine_dir)) == sorted(
        [*invalid_lines.items(), (valid_lines[1], "extra_fields")]
    )
