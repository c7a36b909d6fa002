"""Telemetry data quality checks: failed polls, outages, late revisions, series anomalies and label cardinality."""

from dataclasses import replace

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import LABEL_SET
from fleetmeter.functions.naming import IS_COUNTER
from fleetmeter.functions.numbers import is_finite
from fleetmeter.functions.sql import assign, named
from fleetmeter.functions.times import floor_micros, micros_literal, seconds_between
from fleetmeter.operators.grid import (
    MINUTE_GRID,
    DEDUPLICATE_SAMPLES,
    SAMPLE,
    Grid,
    collect_blocks,
)
from fleetmeter.operators.ordered import PRECEDING_ROWS_FRAME, over, with_previous
from fleetmeter.schemas import UsageLayout
from fleetmeter.sources.formats import BODY_FORMATS
from fleetmeter.sources.responses import (
    POLL_PERIOD_SECONDS,
    POLL_WINDOW_SECONDS,
    parse_deliveries,
)


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``rejected_body`` to unioned responses from any source and drop the parsed content."""
    return parse_deliveries(
        responses, *(replace(fmt, content="false") for fmt in BODY_FORMATS.values())
    ).drop(*(fmt.column for fmt in BODY_FORMATS.values()))


def poll_health(outcomes: DataFrame) -> DataFrame:
    """Count distinct responses and duplicate deliveries per source and cluster in the output of ``with_outcome``."""
    deliveries = outcomes.groupBy(
        "source", "cluster_name", "poll_id", "response_id", "polled_at", "outcome"
    )
    return (
        deliveries.agg(*named(copies="count(*)"))
        .groupBy("source", "cluster_name")
        .agg(
            *named(
                polls="count(DISTINCT poll_id)",
                responses="count(*)",
                repeats="sum(copies - 1)",
                failed="count_if(outcome = 'failed')",
                malformed="count_if(outcome = 'malformed')",
                empty_results="count_if(outcome = 'empty')",
                usable="count_if(outcome = 'usable')",
                last_usable_at="max(IF(outcome = 'usable', polled_at, NULL))",
            )
        )
    )


def collection_gaps(
    responses: DataFrame,
    max_gap_seconds: float = 2 * POLL_PERIOD_SECONDS,
    lookback_seconds: float = POLL_WINDOW_SECONDS,
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between a cluster's successful polls.

    The next poll backfills ``lookback_seconds``; the rest of the gap is reported as ``lost_seconds``.
    """
    polls = (
        responses.filter("status = 200")
        .selectExpr("cluster_name", "polled_at AS ts")
        .distinct()
    )
    gaps = with_previous(polls, ["cluster_name"], {"last_poll_at": "ts"}).selectExpr(
        "cluster_name",
        "last_poll_at",
        "ts AS next_poll_at",
        f"{seconds_between('last_poll_at', 'ts')} AS gap_seconds",
    )
    return assign(
        gaps.filter(f"gap_seconds > {max_gap_seconds}"),
        lost_seconds=f"greatest(gap_seconds - {lookback_seconds}, 0D)",
    )


def revision_lag(writes: DataFrame, layout: UsageLayout) -> DataFrame:
    """Count revised points and measure how long final values take to arrive, per cluster and field.

    A point settles when the value retained by the merge first arrives. The maximum settle time indicates how
    far back polls must read and how long a dashboard's latest values can still change.
    """
    id_columns = [*layout.key, "write_seq", "written_at", layout.place]
    values = writes.unpivot(id_columns, list(layout.fields), "field", "value").filter(
        is_finite("value")
    )
    versions = values.groupBy(*layout.key, "field", "value").agg(
        *named(
            precedence=f"max(struct(write_seq, {layout.place}))",
            arrived_at="min(written_at)",
        )
    )
    settle_seconds = seconds_between(
        "ts", "max_by(arrived_at, struct(precedence, value))"
    )
    points = versions.groupBy(*layout.key, "field").agg(
        *named(versions="count(*)", wait=settle_seconds)
    )
    return points.groupBy("cluster_name", "field").agg(
        *named(
            point_count="count(*)",
            revised_points="count_if(versions > 1)",
            mean_settle_seconds="avg(wait)",
            max_settle_seconds="max(wait)",
        )
    )


def series_health(samples: DataFrame, grid: Grid = MINUTE_GRID) -> DataFrame:
    """Count invalid values, conflicting duplicates, counter resets and scrape gaps per cluster and metric.

    A gap is an interval between consecutive samples that exceeds the grid's range. Series are checked block by
    block, and only the first and last sample of each block are compared across blocks.
    """
    series_keys = ["cluster_name", "metric", "label_set"]
    keyed_samples = samples.selectExpr(
        "cluster_name",
        "metric",
        f"{LABEL_SET} AS label_set",
        f"{floor_micros('unix_micros(ts)', grid.block_seconds)} AS block",
        f"IF({is_finite('value')}, {SAMPLE}, NULL) AS sample",
    )
    conflicting_samples = "filter(samples, (s, i) -> s.t = get(samples, i + 1).t AND s.v != get(samples, i + 1).v)"
    blocks = assign(
        collect_blocks(
            keyed_samples, row_count="count(*)", bad_values="count_if(sample IS NULL)"
        ),
        conflicts=f"size(array_distinct({conflicting_samples}.t))",
        samples=DEDUPLICATE_SAMPLES,
    )
    anomaly_checks = {
        "resets": "{later}.v < {earlier}.v",
        "gaps": f"{{later}}.t - {{earlier}}.t > {micros_literal(grid.range)}",
    }
    within_block_counts = {
        name: f"size(filter(samples, (s, i) -> {check.format(earlier='s', later='get(samples, i + 1)')}))"
        for name, check in anomaly_checks.items()
    }
    summaries = assign(
        blocks,
        sample_count="size(samples)",
        opening="get(samples, 0)",
        closing="try_element_at(samples, -1)",
        **within_block_counts,
    )
    with_previous_sample = assign(
        summaries,
        before=f"last(closing, true) {over(series_keys, 'block', PRECEDING_ROWS_FRAME)}",
        is_first=f"row_number() {over(series_keys, 'block')} = 1",
    )
    total_counts = {
        name: f"sum({name}) + count_if({check.format(earlier='before', later='opening')})"
        for name, check in anomaly_checks.items()
    }
    return with_previous_sample.groupBy("cluster_name", "metric").agg(
        *named(
            row_count="sum(row_count)",
            series_count="count_if(is_first)",
            bad_values="sum(bad_values)",
            sample_count="sum(sample_count)",
            conflicts="sum(conflicts)",
            resets=f"IF({IS_COUNTER}, {total_counts['resets']}, NULL)",
            gaps=total_counts["gaps"],
        )
    )


def label_cardinality(samples: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct series and values per cluster and label name.

    The estimates come from HyperLogLog sketches with ``2 ** precision`` registers.
    """
    # Group by labels in their original order to avoid a per-row sort; the sketches deduplicate reordered label sets.
    label_set_counts = samples.groupBy(
        "cluster_name", "metric", *named(entries="map_entries(labels)")
    ).count()
    labels = label_set_counts.selectExpr(
        "cluster_name",
        "count AS row_count",
        "xxhash64(metric, sort_array(entries)) AS series",
        "entries",
    ).selectExpr("* EXCEPT (entries)", "inline(entries) AS (label_name, label_value)")
    return labels.groupBy("cluster_name", "label_name").agg(
        *named(
            row_count="sum(row_count)",
            series_estimate=f"hll_sketch_estimate(hll_sketch_agg(series, {precision}))",
            values_estimate=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(label_value), {precision}))",
        )
    )
