"""Validate approximate aggregations against exact results, and models against held-out rows."""

import math
import random

import numpy as np
import pytest

from fleetmeter.models import anomalies, forecast, power, workloads
from fleetmeter.models.linear import fit_linear
from fleetmeter.models.store import load_parameters
from fleetmeter.plans import aws, quality
from fleetmeter.queries import (
    cloud,
    cloud_sql,
    insights,
    insights_sql,
    series,
    series_sql,
)
from tests.builders import INF, NAN, at, create_df, observation, values, write
from tests.builders import series as samples_of
from tests.compare import assert_same_rows, run_sql


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    estimates = values(series.approx_series_cardinality(spark, data_dir))
    exact = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, series_sql.EXACT_SERIES_CARDINALITY).to_pylist()
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3:] for row in estimates] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    ]


def test_cardinality_estimates_handle_high_cardinality_labels_and_count_empty_values(
    spark,
):
    samples_df = spark.range(200_000).selectExpr(
        "'c' AS cluster_name",
        "'m' AS metric",
        "map('request', string(id div 2), 'blank', '') AS labels",
    )
    blank_row, request_row = values(
        quality.label_cardinality(samples_df),
        "label_name",
        "series_estimate",
        "values_estimate",
    )
    assert blank_row[1:] == pytest.approx((100_000, 1), rel=0.05)
    assert request_row[1:] == pytest.approx((100_000, 100_000), rel=0.05)


def test_reordered_labels_and_missing_values_add_rows_but_not_series(spark):
    same_series_samples = samples_of("m", {0: 1, 1: None}, a="1", b="2") + samples_of(
        "m", {0: NAN}, b="2", a="1"
    )
    samples_df = create_df(
        spark,
        "metric_samples",
        same_series_samples
        + samples_of("other", {0: 1}, a="1 ")
        + samples_of("bare", {0: 1}),
    )
    assert values(quality.label_cardinality(samples_df).drop("cluster_name")) == [
        ("a", 4, 2, 2),
        ("b", 3, 1, 1),
    ]


def test_percentiles_skip_duplicates_null_function_names_and_non_finite_durations(
    spark,
):
    valid_rows = [
        observation(n, "f", "Duration", n, value) for n, value in enumerate((1, 2, 30))
    ]
    excluded_rows = [
        observation(9, "f", "Duration", 0, value) for value in (NAN, INF, None)
    ]
    excluded_rows += [
        observation(2, "f", "Duration", 2, 30, delay) for delay in (5, 900)
    ]
    excluded_rows += [
        observation(8, None, "Duration", 0, 99),
        observation(7, "f", "Invocations", 0, 99),
    ]
    percentiles_df = aws.duration_percentiles(
        create_df(spark, "lambda_observations", valid_rows + excluded_rows)
    )
    assert values(percentiles_df) == [("aws", "f", 0, 3, 2, 30, 30)]


def assert_within_half_a_percent_of_rank(
    durations: list, count: int, *percentiles: float
) -> None:
    assert count == len(durations)
    for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = min(math.ceil((quantile + 0.005) * count), count)
        assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_duration_percentiles_are_within_rank_tolerance(spark, data_dir):
    sort_keys = [
        (key, "ascending") for key in ("cluster_name", "function_name", "bucket")
    ]
    exact = (
        run_sql(data_dir, cloud_sql.SORTED_HOURLY_DURATIONS)
        .sort_by(sort_keys)["durations"]
        .to_pylist()
    )
    for durations, row in zip(
        exact, values(cloud.approx_duration_percentiles(spark, data_dir)), strict=True
    ):
        assert_within_half_a_percent_of_rank(durations, *row[3:])


def test_duration_percentiles_stay_accurate_for_high_volume_function(spark):
    invocations_df = spark.range(100_000).selectExpr(
        "id AS invocation_id",
        "'aws' AS cluster_name",
        "'f' AS function_name",
        "'Duration' AS metric",
        "timestamp_millis(id) AS ts",
        "double(id * id) AS value",
    )
    (row,) = values(aws.duration_percentiles(invocations_df))
    assert_within_half_a_percent_of_rank([n * n for n in range(100_000)], *row[3:])


def assert_converged(classified_pdf, num_classes: int) -> None:
    vectors = classified_pdf[list(workloads.WORKLOAD_FEATURES)].to_numpy()
    assert sorted(set(classified_pdf.class_id)) == list(range(num_classes))
    centroids = np.array(
        [vectors[classified_pdf.class_id == n].mean(axis=0) for n in range(num_classes)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(vectors)), classified_pdf.class_id]
    assert classified_pdf.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-8
    )
    assert classified_pdf.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-8
    )


def test_workload_clustering_converges(spark, data_dir):
    classified = insights.workload_classes(spark, data_dir).toArrow()
    vectors = run_sql(data_dir, insights_sql.WORKLOAD_VECTORS)
    assert_same_rows(classified.select(vectors.column_names), vectors)
    assert_converged(classified.to_pandas(), 4)


def create_active_functions_df(spark, *invocation_counts: float):
    usage_fields = {"average_execution_time": 0.3, "pods_mem_sum_bytes": 7}
    rows = [
        write(1, 0, function=str(n), success_invocations=count, **usage_fields)
        for n, count in enumerate(invocation_counts)
    ]
    return create_df(spark, "function_writes", rows)


@pytest.mark.parametrize(("calls", "classes"), [((3, 3, 3, 70, 70), 2), ((0,), 0)])
def test_class_count_does_not_exceed_distinct_workloads(
    spark, tmp_path, calls, classes
):
    classified_df = workloads.train_workload_classes(
        create_active_functions_df(spark, *calls), str(tmp_path)
    )
    assert sorted(set(values(classified_df, "class_id", "distance"))) == [
        (n, 0) for n in range(classes)
    ]
    assert len(workloads.load_centroids(spark, str(tmp_path))) == classes


def test_empty_classes_are_reseeded(spark):
    vectors_df = workloads.build_workload_vectors(
        create_active_functions_df(spark, 1, 2, 100, 10_000, 10_000)
    )
    centroids = workloads.refine_centroids(
        vectors_df, [[0.0, 0.0, 0.0], [99.0, 0.0, 0.0], [98.0, 0.0, 0.0]], 3
    )
    assert_converged(workloads.assign_classes(vectors_df, centroids).toPandas(), 3)


def test_linear_fit_handles_constant_and_duplicate_features(spark):
    df = create_df(
        spark,
        "x double, twin double, fixed double, y double",
        [(x, x, 5, 2 + 3 * x) for x in range(9)],
    )
    model = fit_linear(df, ["x", "twin", "fixed"], "y")
    assert (model.intercept, model.weights) == (
        pytest.approx(2),
        pytest.approx({"x": 1.5, "twin": 1.5, "fixed": 0}),
    )


def test_power_estimates_match_least_squares_baseline_on_held_out_rows(spark, data_dir):
    estimates = insights.estimate_unmetered_power(spark, data_dir).toArrow()
    examples = run_sql(data_dir, insights_sql.POWER_EXAMPLES)
    assert_same_rows(
        estimates.drop_columns("estimated"),
        examples.select(estimates.column_names[:-1]),
    )
    join_keys = ["cluster_name", "ts"]
    joined_pdf = (
        examples.to_pandas()
        .merge(estimates.select([*join_keys, "estimated"]).to_pandas(), on=join_keys)
        .assign(one=1)
    )
    train_pdf, test_pdf = (
        joined_pdf[joined_pdf.data_role == role] for role in ("train", "test")
    )
    feature_columns = ["one", "avg_cpu_user", "avg_cpu_system"]
    baseline = (
        test_pdf[feature_columns]
        @ np.linalg.lstsq(train_pdf[feature_columns], train_pdf.measured, rcond=None)[0]
    )
    assert len(test_pdf) >= 20
    assert (joined_pdf.estimated >= 0).all()
    assert np.linalg.norm(
        test_pdf.estimated - test_pdf.measured
    ) <= 1.15 * np.linalg.norm(baseline - test_pdf.measured)


def test_power_model_requires_metered_data_and_is_saved_with_error_metrics(
    spark, tmp_path
):
    def make_point(minute, cpu_user, amperes):
        return write(
            1,
            60 * minute,
            avg_cpu_user=cpu_user,
            avg_cpu_system=0,
            avg_power_consumption=amperes,
        )

    model_dir = str(tmp_path)
    unmetered_df = create_df(
        spark, "system_writes", [make_point(1, 0, None), make_point(2, 1, None)]
    )
    assert values(power.train_power_model(unmetered_df, model_dir), "estimated") == [
        (None,),
        (None,),
    ]
    with pytest.raises(FileNotFoundError):
        power.load_power_model(spark, model_dir)

    power.train_power_model(
        create_df(
            spark,
            "system_writes",
            [make_point(1, 0.5, 1), make_point(2, 1, 3), make_point(5, 1, 7)],
        ),
        model_dir,
    )
    assert load_parameters(spark, model_dir)["error"] == {
        "test_rows": 1,
        "rmse": pytest.approx(4),
    }
    estimates_df = power.estimate_power(
        power.build_power_examples(unmetered_df),
        power.load_power_model(spark, model_dir),
    )
    assert values(estimates_df, "estimated") == [(0,), (3,)]


def test_forecasts_beat_naive_baseline_on_held_out_hour(spark, data_dir):
    forecasts = insights.invocation_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        forecasts.drop_columns("forecast"),
        run_sql(data_dir, insights_sql.FORECAST_EXAMPLES),
    )
    forecasts_pdf = forecasts.to_pandas()
    test_pdf = forecasts_pdf[forecasts_pdf.data_role == "test"]
    assert (
        np.isfinite(forecasts_pdf.forecast).all()
        and (forecasts_pdf.forecast >= 0).all()
    )
    assert np.linalg.norm(test_pdf.forecast - test_pdf.actual) < np.linalg.norm(
        test_pdf.previous - test_pdf.actual
    )


def test_held_out_count_affects_only_later_forecasts(spark, tmp_path):
    counts = [random.Random(minute).randrange(100) for minute in range(200)]

    def create_points_df(invocation_counts):
        writes = [
            write(1, 60 * minute, success_invocations=n)
            for minute, n in enumerate(invocation_counts)
        ]
        return create_df(spark, "function_writes", writes)

    before = values(
        forecast.train_forecast(create_points_df(counts), str(tmp_path), at(60 * 100)),
        "ts",
        "forecast",
    )
    modified_df = create_points_df([*counts[:119], 5000, *counts[120:]])
    after = values(
        forecast.train_forecast(modified_df, str(tmp_path), at(60 * 100)),
        "ts",
        "forecast",
    )
    assert [ts / 60 for (ts, a), (_, b) in zip(before, after) if a != b] == list(
        range(120, 140)
    )
    saved_model = forecast.load_forecast_model(spark, str(tmp_path))
    assert (
        values(
            forecast.forecast(
                forecast.build_forecast_examples(modified_df), saved_model
            ),
            "ts",
            "forecast",
        )
        == after
    )


def test_detects_multivariate_anomalies_per_function(spark, tmp_path):
    rng = random.Random(3)

    def make_point(minute, function, calls, cpu_per_call=0.01, latency=0.2):
        signals = {
            "pods_cpu_sum": calls * cpu_per_call,
            "average_execution_time": latency,
        }
        noisy_signals = {
            name: value * rng.lognormvariate(0, 0.1) for name, value in signals.items()
        }
        return write(
            1,
            60 * minute,
            function=function,
            success_invocations=calls,
            **noisy_signals,
        )

    normal_rows = [
        make_point(minute, "quick", rng.lognormvariate(5, 1)) for minute in range(300)
    ]
    normal_rows += [
        make_point(minute, "slow", rng.lognormvariate(5, 1), latency=3)
        for minute in range(300)
    ]
    no_history_rows = [make_point(300, "new", 1e6), write(1, 0, function="empty")]
    # Both 60 calls and 3 cores are common for this function, but not in the same minute.
    anomalous_rows = [
        make_point(301, "quick", 150, latency=3),
        make_point(302, "quick", 60, cpu_per_call=0.05),
    ]
    functions_df = create_df(
        spark, "function_writes", normal_rows + no_history_rows + anomalous_rows
    )
    scored_df = anomalies.train_anomaly_profiles(
        functions_df, create_df(spark, "system_writes", []), str(tmp_path)
    )
    rows = values(scored_df, "ts", "function_name", "cause", "is_anomaly", "score")
    assert len(rows) == 604
    assert [row[:3] for row in rows if row[3]] == [
        (60 * 301, "quick", "latency"),
        (60 * 302, "quick", "cpu"),
    ]
    assert [row[1] for row in rows if row[4] is None] == ["empty"]


def test_flags_spike_in_short_history(spark, tmp_path):
    rng = random.Random(5)

    def make_point(minute, latency):
        signals = {
            "success_invocations": 100,
            "pods_cpu_sum": 1,
            "average_execution_time": latency,
        }
        return write(
            1,
            60 * minute,
            **{
                name: value * rng.lognormvariate(0, 0.1)
                for name, value in signals.items()
            },
        )

    functions_df = create_df(
        spark,
        "function_writes",
        [make_point(minute, 3 if minute == 6 else 0.2) for minute in range(10)],
    )
    scored_df = anomalies.train_anomaly_profiles(
        functions_df, create_df(spark, "system_writes", []), str(tmp_path)
    )
    assert values(scored_df.where("is_anomaly"), "ts", "cause") == [(360, "latency")]


def test_systematically_missing_signals_cause_few_false_positives(spark, tmp_path):
    rng = random.Random(4)

    def make_point(minute):
        # Memory is reported every other minute, and traffic has high variance only in those minutes.
        has_memory_metric = minute % 2 == 0
        calls = rng.lognormvariate(8, 2 if has_memory_metric else 0.1)
        memory = calls * rng.lognormvariate(0, 1) if has_memory_metric else None
        return write(
            1, 60 * minute, success_invocations=calls, pods_mem_sum_bytes=memory
        )

    functions_df = create_df(
        spark, "function_writes", [make_point(minute) for minute in range(600)]
    )
    scored_df = anomalies.train_anomaly_profiles(
        functions_df, create_df(spark, "system_writes", []), str(tmp_path)
    )
    assert scored_df.where("is_anomaly").count() <= 6


def test_shared_dataset_has_high_score_coverage_and_low_anomaly_rate(spark, data_dir):
    scored_pdf = insights.usage_anomalies(spark, data_dir).toPandas()
    assert not scored_pdf.duplicated(["cluster_name", "function_name", "ts"]).any()
    assert scored_pdf.score.notna().mean() > 0.9
    assert 0 < scored_pdf.is_anomaly.mean() < 0.05
