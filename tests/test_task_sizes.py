"""Test that backfill tasks are sized by sample count, regardless of compression ratio. All samples are synthetic."""

from fleetmeter.jobs import backfill
from fleetmeter.sources import tables
from tests.builders import CLUSTERS, write_input_tables, series, values


def test_backfill_limits_samples_per_task(spark, rig, monkeypatch):
    num_files = 3 * max(8, spark.sparkContext.defaultParallelism)
    captured_dfs = []
    for pod in range(num_files):
        write_input_tables(
            rig.folder,
            metric_samples=series(
                "kube_pod_info", {40: 1, 50: 1}, "whisk", pod=f"w{pod:03}-guest-f"
            ),
        )
    empty_cloud_tables = {
        "lambda_observations": [],
        "lambda_log_payloads": [],
        "gcf_points": [],
    }
    data_dir = write_input_tables(
        rig.folder, cluster_configs=CLUSTERS, **empty_cloud_tables
    )
    original_conf = spark.conf.getAll
    original_backfill = backfill.backfill_system_usage

    def capture_samples(samples_df, *args):
        captured_dfs.append(samples_df)
        return original_backfill(samples_df, *args)

    monkeypatch.setattr(tables, "_SAMPLES_PER_TASK", 2)
    monkeypatch.setattr(backfill, "backfill_system_usage", capture_samples)
    backfill.backfill_all_clusters(spark, data_dir, rig.warehouse)
    assert values(rig.warehouse.functions.read(), "ts", "replicas") == [
        (60 * minute, num_files) for minute in range(1, 6)
    ]
    (samples_df,) = captured_dfs
    assert (
        values(
            samples_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
        == [(2,)] * num_files
    )
    assert samples_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == str(
        num_files
    )
    assert spark.conf.getAll == original_conf
