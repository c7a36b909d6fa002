"""Test that unordered tables are partitioned into slices by arrival time. All samples are synthetic."""

import random
from itertools import pairwise

import pytest

from fleetmeter.streaming.replay import _stage_slices
from tests.builders import write_input_tables, series, values


def stage_test_slices(spark, data_dir, slices: int):
    """Stage and return the slices of two files, each holding a different metric over the full time range."""
    for metric in "ab":
        timestamps = random.Random(metric).sample(range(600), 600)
        write_input_tables(
            data_dir,
            metric_samples=series(metric, {ts: ts for ts in timestamps}, pod=metric),
        )
    _stage_slices(
        spark, str(data_dir), ["metric_samples"], f"{data_dir}/staging", slices, 1, ()
    )
    return spark.read.parquet(f"{data_dir}/staging")


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_slices_are_balanced_ordered_and_complete(spark, tmp_path, slices):
    staged_df = stage_test_slices(spark, tmp_path, slices)
    expected = [
        (metric, metric, ts, ts, ts + 1) for metric in "ab" for ts in range(600)
    ]
    assert (
        values(staged_df, "metric", "labels.pod", "ts", "value", "received_at")
        == expected
    )
    slice_ids = [slice_id for _, slice_id in values(staged_df, "received_at", "slice")]
    assert all(earlier <= later for earlier, later in pairwise(slice_ids))
    assert list(map(slice_ids.count, range(slices))) == pytest.approx(
        [1200 / slices] * slices, rel=0.1
    )


def test_staging_does_not_shuffle_rows(spark, tmp_path):
    original_conf = spark.conf.getAll
    file_metric_pairs = values(
        stage_test_slices(spark, tmp_path, 3)
        .select("_metadata.file_path", "metric")
        .distinct()
    )
    assert len(file_metric_pairs) == len(dict(file_metric_pairs))
    assert spark.conf.getAll == original_conf
