"""End-to-end CLI tests, from loading writes to exporting them."""

import pytest

from fleetmeter.cli import parse_arguments
from fleetmeter.sinks.warehouse import Warehouse
from tests.builders import CLUSTERS, write_input_tables, series, values, write


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under the test's temporary directory."""

    def run_command(command: str) -> None:
        args = parse_arguments(
            [token.replace("@", f"{tmp_path}/") for token in command.split()]
        )
        args.run(spark, args)

    return run_command


def test_load_compact_show_publish_roll_up_and_export(spark, tmp_path, run):
    system_writes = [
        write(1, 60, cluster, avg_cpu_user=0.5) for cluster in ("faas", "whisk")
    ]
    write_input_tables(
        tmp_path / "in",
        function_writes=[write(1, 0, replicas=1), write(2, 0, replicas=2)],
        system_writes=system_writes,
    )
    run("load --input @in --warehouse @live")
    run("compact --warehouse @live --into @archive")
    run("compact --warehouse @live")
    run(
        "dashboard --warehouse @archive --start 2024-01-01T00:00:00 --cluster fa.* --save @panels"
    )
    for _ in range(2):
        run("publish --warehouse @live --output @plain --first-day 2024-01-01")
    run("expire --warehouse @archive --keep-days 1")
    run("leftovers --warehouse @archive --stream @progress")
    run("rollup --warehouse @archive --output @hourly")
    run(
        "history --warehouse @archive --hourly @hourly --end 2024-01-02T00:00 --cluster faas --save @week"
    )
    run("export --warehouse @archive --output @lines")
    run(
        "forward --input @in --output @cycles --checkpoint @progress --once --functions-measurement usage"
    )
    run("restore --dump @cycles --warehouse @restored --functions-measurement usage")

    panels = values(
        spark.read.parquet(str(tmp_path / "panels")),
        "panel",
        "cluster_name",
        "bucket",
        "value",
    )
    assert panels == [
        ("cpu", "faas", 0, None),
        ("cpu", "faas", 60, 0.5),
        ("gauge", "faas", 60, 0.5),
    ]
    hourly_df = spark.read.parquet(str(tmp_path / "hourly" / "functions_usage_table"))
    assert values(hourly_df, "field", "total") == [("replicas", 2)]
    history_df = spark.read.parquet(str(tmp_path / "week"))
    assert (
        values(history_df.filter("point_count > 0"))
        == [("faas", "avg_cpu_user", 0, 3600, 0.5, 1)]
        and history_df.count() == 169
    )
    assert values(
        Warehouse.under(spark, str(tmp_path / "restored")).functions.read(), "replicas"
    ) == [(2,)]
    assert values(
        spark.read.parquet(str(tmp_path / "plain" / "functions_usage_table")),
        "replicas",
    ) == [(2,)]
    assert "replicas=2.0 1704067200000" in "".join(
        file.read_text() for file in tmp_path.glob("lines/*/part-*")
    )


def test_stream_runs_once_until_heartbeat_and_rebuild_refuses_to_overwrite_output(
    spark, tmp_path, run
):
    memory_samples = series("node_memory_MemTotal_bytes", {60: 8}, instance="n")
    write_input_tables(
        tmp_path / "in", cluster_configs=[], metric_samples=memory_samples
    )
    write_input_tables(tmp_path / "new", cluster_configs=CLUSTERS)
    run(
        "register --input @in --configs @new/cluster_configs.parquet --start 2024-01-01T00:01"
    )
    run("heartbeat --checkpoint @checkpoint --until 2024-01-01T00:07:10")
    run(
        "start --feed system-usage --once --input @in --warehouse @live --checkpoint @checkpoint"
    )
    with pytest.raises(FileExistsError):
        run("rebuild --feed system-usage --input @in --warehouse @live")
    table = Warehouse.under(spark, str(tmp_path / "live")).infrastructure
    assert values(table.read(), "ts", "node") == [(60, "n")]


def test_reports_and_models_read_from_warehouse(spark, tmp_path, run):
    points = [
        write(1, t, success_invocations=3, error_500_invocations=t) for t in (0, 1)
    ]
    write_input_tables(tmp_path / "in", function_writes=points, system_writes=[])
    run("load --input @in --warehouse @live")
    run(
        "report error-rates --warehouse @live --start 2024-01-01T00:00:01 --save @errors"
    )
    run("train forecast --warehouse @live --output @model --save @forecasts")
    assert values(spark.read.parquet(str(tmp_path / "errors")), "error_rate") == [
        (0.25,)
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "forecasts")), "data_role", "forecast"
    ) == [("test", 3)]


def test_queries_are_run_by_name(tmp_path, run, capsys):
    write_input_tables(tmp_path / "in", system_writes=[write(1, 60, avg_cpu_user=0.5)])
    run("query cpu_gauge --input @in")
    assert "green" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query no_such_query --input @in")


def test_streams_poll_every_thirty_seconds_by_default():
    assert (
        parse_arguments("start --input a --warehouse b --checkpoint c".split()).period
        == 30
    )
    assert (
        parse_arguments(
            "start --input a --warehouse b --checkpoint c --feed dashboard".split()
        ).period
        == 10
    )
