"""DuckDB definitions of the expected output of the queries in ``streams`` after all input is processed."""

from fleetmeter.queries import cloud_sql, metrics_sql, panels_sql, series_sql
from fleetmeter.queries.shared_sql import with_on_time_rows

ON_TIME_OPENFAAS_USAGE = with_on_time_rows(
    metrics_sql.openfaas_usage("cluster_name, ts"), "metric_samples"
)
ON_TIME_OPENWHISK_USAGE = with_on_time_rows(
    metrics_sql.openwhisk_usage("cluster_name, ts"), "metric_samples"
)
ON_TIME_SYSTEM_USAGE = with_on_time_rows(
    metrics_sql.system_usage("cluster_name, ts"), "metric_samples"
)

ON_TIME_SAMPLES = with_on_time_rows(
    f"SELECT cluster_name, metric, series_key, ts, value FROM ({series_sql.INGEST_SAMPLES})",
    "metric_samples",
)

ON_TIME_LAMBDA_MINUTES = with_on_time_rows(
    cloud_sql.LAMBDA_PERIOD_STATISTICS, "lambda_observations"
)
ON_TIME_GCF_MINUTES = with_on_time_rows(cloud_sql.GCF_ALIGNED_SERIES, "gcf_points")

ON_TIME_LAMBDA_MINUTES_WITH_LOGS = f"""
FROM ({ON_TIME_LAMBDA_MINUTES})
JOIN ({cloud_sql.log_minute_means("polled_at <= ts + INTERVAL 300 SECOND")}) USING (cluster_name, function_name, ts)"""

LATENESS_TOTALS = """
SELECT cluster_name, date_trunc('minute', ts) AS ts, count(*) FILTER (delay <= 300) AS accepted,
       count(*) FILTER (delay > 300) AS too_late, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM metric_samples) GROUP BY ALL"""

LIVE_CPU_GAUGE = panels_sql.gauges(60)
