"""Tests for alignment and merging, and for sliced order-dependent operators against Python reference results."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest

from fleetmeter.functions.numbers import magnitude_bucket
from fleetmeter.functions.times import TimeRange
from fleetmeter.operators import align, joins, ordered
from fleetmeter.operators.buckets import bucket_means, fill_null_buckets
from fleetmeter.operators.components import connected_components
from fleetmeter.operators.merge import (
    deduplicate_by_order,
    latest_values,
    compact_writes,
    upsert_points,
)
from fleetmeter.schemas import INFRASTRUCTURE
from tests.builders import INF, NAN, at, create_df, values, write

COLUMNS = {name: align.rollup_mean(name) for name in "xyz"}


@pytest.fixture
def measures(spark):
    rows = [
        (1, "x", 1),
        (1, "x", None),
        (1, "x", 3),
        (2, "x", None),
        (2, "y", 5),
        (3, "y", 6),
        (4, "other", 9),
    ]
    return create_df(
        spark,
        "poll int, ts timestamp, field string, value double",
        [(7, *row) for row in rows],
    )


def test_outer_alignment_leaves_gaps_null(measures):
    aligned_df = align.align_outer(measures, ["ts"], COLUMNS)
    assert values(aligned_df) == [
        (1, 2, None, None),
        (2, None, 5, None),
        (3, None, 6, None),
    ]


def test_zero_fill_skips_fields_absent_from_scope(measures):
    by_poll_df = align.align_zero_filled(measures, ["poll", "ts"], COLUMNS, ["poll"])
    by_step_df = align.align_zero_filled(measures, ["ts"], COLUMNS, ["ts"])
    assert values(by_poll_df.drop("poll")) == [
        (1, 2, 0, None),
        (2, 0, 5, None),
        (3, 0, 6, None),
    ]
    assert values(by_step_df) == [
        (1, 2, None, None),
        (2, 0, 5, None),
        (3, None, 6, None),
    ]


def test_inner_alignment_skips_absent_fields_and_treats_null_points_as_present(
    measures,
):
    assert values(align.align_inner(measures, ["poll", "ts"], COLUMNS, ["poll"])) == [
        (7, 2, None, 5, None)
    ]


def test_union_keeps_all_or_only_common_columns(spark):
    dfs = [
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "c int, a int", [(3, 1)]),
    ]
    assert values(joins.union_all(dfs)) == [(1, None, 3), (1, 2, None)]
    assert values(joins.union_common_columns(dfs)) == [(1,), (1,)]


def test_deduplication_keeps_latest_row_or_latest_non_null_value_per_column(spark):
    df = create_df(
        spark, "key int, version int, a int, b int", [(0, 1, 1, 2), (0, 2, 5, None)]
    )
    assert values(deduplicate_by_order(df, ["key"], ["version"])) == [(0, 2, 5, None)]
    assert values(latest_values(df, ["key"], "version")) == [(0, 5, 2)]


def test_upsert_resolves_conflicts_by_sequence_then_node_then_value(spark):
    writes = [
        write(1, 0, node="zzz", avg_cpu_user=9, avg_cpu_idle=2, avg_cpu_system=3),
        write(2, 0, node=None, avg_cpu_user=8, avg_cpu_idle=NAN, avg_cpu_system=INF),
        write(2, 0, node="worker-10", avg_cpu_user=7),
        write(2, 0, node="worker-9", avg_cpu_user=4),
        write(2, 0, node="worker-9", avg_cpu_user=5),
        write(1, 60),
    ]
    points_df = upsert_points(create_df(spark, "system_writes", writes), INFRASTRUCTURE)
    assert values(
        points_df, "ts", "node", "avg_cpu_user", "avg_cpu_idle", "avg_cpu_system"
    ) == [
        (0, "worker-9", 5, 2, 3),
        (60, None, None, None, None),
    ]


def test_log_compaction_preserves_upsert_results(spark):
    rng = random.Random(1)

    def generate_write_log(size):
        rows = [
            write(
                rng.randrange(-3, 5),
                rng.randrange(40),
                node=rng.choice([None, "a", "b"]),
                measurement_category=rng.choice([None, "x", "y"]),
                **{
                    field: rng.choice([None, None, NAN, 1, 2, 3])
                    for field in INFRASTRUCTURE.fields[:3]
                },
            )
            for _ in range(size)
        ]
        return create_df(
            spark, "system_writes", [*rows, write(1, size, measurement_category=None)]
        ).drop("written_at")

    original_df = generate_write_log(500)
    updates_df = generate_write_log(60)
    compacted_df = compact_writes(original_df, INFRASTRUCTURE)
    assert compacted_df.count() < 200
    merged = [
        values(upsert_points(df.unionByName(updates_df), INFRASTRUCTURE))
        for df in (original_df, compacted_df)
    ]
    assert merged[0] == merged[1]


def test_empty_buckets_are_null_and_all_null_series_are_dropped(spark):
    rows = [("a", 10, 1), ("a", 20, 3), ("a", 130, 5), ("b", 0, None)]
    points_df = create_df(spark, "tag string, ts timestamp, v double", rows)
    means_df = bucket_means(points_df, ["v"], ["tag"], 60)
    filled_df = fill_null_buckets(means_df, ["tag"], 60, TimeRange(at(-1), at(239)))
    assert values(filled_df, "bucket", "v") == [
        (-60, None),
        (0, 2),
        (60, None),
        (120, 5),
        (180, None),
    ]
    with pytest.raises(ValueError, match="both ends"):
        fill_null_buckets(means_df, ["tag"], 60, TimeRange(at(0)))


def random_points(seed: int) -> list[tuple]:
    """Generate sorted points with nulls, long time gaps and a skewed key distribution."""
    rng = random.Random(seed)
    return [
        (key, ts, rng.choice([None, None, 1, 79, 80, 85, 90, 95]))
        for key, size in (("hot", 600), ("rare", 3), ("usual", 60))
        for ts in accumulate(
            rng.choices([1, 10, 20, 30, 31, 450], weights=[9, 9, 3, 3, 1, 1], k=size),
            initial=-200,
        )
    ]


def create_points_df(spark, points):
    return create_df(spark, "key string, ts timestamp, v double", points)


def test_previous_values_carry_across_empty_slices_but_not_keys(spark):
    points = random_points(1)
    latest_by_key = {}
    expected = []
    for key, ts, value in points:
        expected.append((key, ts, latest_by_key.get(key)))
        if value is not None:
            latest_by_key[key] = value
    result_df = ordered.with_previous(
        create_points_df(spark, points), ["key"], {"before": "v"}, slice_seconds=25
    )
    assert values(result_df, "key", "ts", "before") == expected


def test_running_totals_accumulate_across_buckets(spark):
    points = [
        (key, ts, (value or 0) - 80 + ts % 7) for key, ts, value in random_points(2)
    ]
    times_by_key = defaultdict(list)
    for key, ts, _ in sorted(points, key=lambda point: (point[2], point[1])):
        times_by_key[key].append(ts)
    expected = [
        (key, t, rank, len(times))
        for key, times in times_by_key.items()
        for rank, t in enumerate(times, 1)
    ]
    ranked_df = ordered.running_total(
        create_points_df(spark, points), ["key"], "v, ts", magnitude_bucket("v")
    )
    assert values(ranked_df, "key", "ts", "running_total", "grand_total") == sorted(
        expected
    )


def test_as_of_join_matches_latest_row_strictly_within_tolerance(spark):
    left = random_points(3)
    right = [(key, ts, ts) for key, ts, _ in random_points(4)]
    expected = [
        (
            key,
            ts,
            max(
                (t for k, t, _ in right if k == key and ts - 30 < t <= ts), default=None
            ),
        )
        for key, ts, _ in left
    ]
    joined_df = ordered.as_of_join(
        create_points_df(spark, left).drop("v"),
        create_points_df(spark, right),
        ["key"],
        30,
    )
    assert values(joined_df) == expected


@pytest.mark.parametrize("slice_seconds", [7, 120, 1_000_000])
def test_episodes_are_independent_of_slice_size(spark, slice_seconds):
    points = random_points(5)
    runs = []
    current_run = None
    for key, ts, value in (point for point in points if point[2] is not None):
        if value < 80:
            current_run = None
        elif (
            current_run and current_run[-1][0] == key and ts - current_run[-1][1] <= 30
        ):
            current_run.append((key, ts, value))
        else:
            runs.append(current_run := [(key, ts, value)])
    expected = [
        (run[0][0], run[0][1], run[-1][1], len(run), max(value for *_, value in run))
        for run in runs
    ]
    assert (
        values(
            ordered.find_episodes(
                create_points_df(spark, points), ["key"], "v", 80, 30, slice_seconds
            )
        )
        == expected
    )


def test_connected_components_resolve_long_chains_within_each_scope(spark):
    chain = random.Random(6).sample(range(100, 140), 40)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("star", 139, leaf) for leaf in range(120, 139)] + [
        ("star", 2, 1),
        ("star", 1, 2),
        ("star", 5, 5),
    ]
    expected = [("chain", vertex, 100) for vertex in range(101, 140)]
    expected += [("star", 2, 1), *(("star", vertex, 120) for vertex in range(121, 140))]
    assert (
        values(
            connected_components(
                create_df(spark, "scope string, a int, b int", edges), ["scope"]
            )
        )
        == expected
    )
