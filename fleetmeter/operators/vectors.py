"""Aggregate across the series of a vector at each step: sums, ratios and histogram quantiles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetmeter.functions.histograms import (
    BUCKET_BOUND,
    bucket_quantile,
    sort_and_merge_buckets,
)
from fleetmeter.functions.labels import LABEL_SET, label, series_key
from fleetmeter.functions.sql import assign, literal, named, is_in, case_when

_HISTOGRAM_KEY = series_key(f"filter({LABEL_SET}, pair -> pair.key != 'le')")
_BUCKETS = sort_and_merge_buckets(
    "collect_list(struct(bound, value AS rate)) FILTER (WHERE bound IS NOT NULL)"
)


@dataclass(frozen=True)
class SeriesAggregation:
    """SQL expressions that aggregate a group of series into one value per step.

    Attributes:
        value: Aggregate expression over the ``value``, ``metric`` and histogram ``bound`` of a group's series.
        group: String expression that derives the grouping key from ``labels``.
        complete: Boolean aggregate that is true if the group has all the inputs required to produce a row.
        partners: Additional metrics whose series belong in the group.
        gathers_buckets: Whether ``value`` collects the group's buckets into a list. Such an aggregate cannot use
            Spark's fast hash aggregation, and disables it for any other aggregate computed alongside it.
    """

    value: str
    group: str = "''"
    complete: str = "true"
    partners: tuple[str, ...] = ()
    gathers_buckets: bool = False


SERIES_MEAN = SeriesAggregation("avg(value)")
SERIES_SUM = SeriesAggregation("sum(value)")
SERIES_MAX = SeriesAggregation("max(value)")
SERIES_COUNT = SeriesAggregation("double(count(*))")


def sum_by(*labels: str) -> SeriesAggregation:
    """Sum series grouped by the given labels. Missing and empty labels are treated as equal."""
    grouping_labels = (
        f"filter({LABEL_SET}, pair -> {is_in('pair.key', labels)} AND pair.value != '')"
    )
    return SeriesAggregation("sum(value)", series_key(grouping_labels))


def divided_by(metric: str, formula: str = "{ratio}") -> SeriesAggregation:
    """Divide each series by the ``metric`` series with the same labels, and substitute the ratio into ``formula``.

    Unmatched series are dropped. Division by zero yields a row with a null value.
    """
    dividend, divisor = (
        f"max(value) FILTER (WHERE metric {op} {literal(metric)})" for op in ("!=", "=")
    )
    value = formula.format(ratio=f"try_divide({dividend}, {divisor})")
    return SeriesAggregation(
        value, series_key(), complete="count(*) = 2", partners=(metric,)
    )


def quantile(q: float) -> SeriesAggregation:
    """Interpolate the ``q``-quantile from histogram bucket series that differ only in their ``le`` label."""
    return SeriesAggregation(
        bucket_quantile(_BUCKETS, q),
        _HISTOGRAM_KEY,
        "count(bound) > 0",
        gathers_buckets=True,
    )


def chosen_by(
    column: str, aggregations: Mapping[str, SeriesAggregation]
) -> SeriesAggregation:
    """Build an aggregation that dispatches to one of ``aggregations`` by the value of the grouping ``column``."""
    case_exprs = {
        attr: case_when(
            column, {name: getattr(agg, attr) for name, agg in aggregations.items()}
        )
        for attr in ("value", "group", "complete")
    }
    return SeriesAggregation(**case_exprs)


def with_group_keys(series_df: DataFrame, combination: SeriesAggregation) -> DataFrame:
    """Replace ``labels`` with the ``series_key`` and ``bound`` columns used by ``aggregate_groups``.

    Accepts vectors or blocks, and is cheaper on blocks.
    """
    return assign(series_df, series_key=combination.group, bound=BUCKET_BOUND).drop(
        "labels"
    )


def aggregate_groups_by_name(
    vector_df: DataFrame,
    keys: Sequence[str],
    column: str,
    aggregations: Mapping[str, SeriesAggregation],
) -> dict[tuple[str, ...], DataFrame]:
    """Run ``aggregate_groups`` with the aggregation named by ``column``.

    Returns DataFrames keyed by the aggregation names they contain. All series share one hash aggregate and its
    shuffle, in which histograms keep one row per bucket. Only those rows go through a second aggregate that collects
    the buckets.
    """
    histogram_aggs = {
        name: agg for name, agg in aggregations.items() if agg.gathers_buckets
    }
    scalar_names = tuple(name for name in aggregations if name not in histogram_aggs)
    bucketed_df = assign(
        vector_df, bound=f"IF({is_in(column, histogram_aggs)}, bound, NULL)"
    )
    first_pass_agg = chosen_by(
        column, {**aggregations, **dict.fromkeys(histogram_aggs, SERIES_SUM)}
    )
    # The generator blocks predicate pushdown, so consumers with different filters still share one evaluation and its
    # small shuffle.
    shared_df = aggregate_groups(
        bucketed_df, [*keys, column, "bound"], first_pass_agg
    ).selectExpr("inline(array(struct(*)))")
    results = (
        {scalar_names: shared_df.filter(is_in(column, scalar_names))}
        if scalar_names
        else {}
    )
    if histogram_aggs:
        buckets_df = shared_df.filter(is_in(column, histogram_aggs))
        results[tuple(histogram_aggs)] = aggregate_groups(
            buckets_df, [*keys, column], chosen_by(column, histogram_aggs)
        )
    return results


def aggregate_groups(
    vector_df: DataFrame, keys: Sequence[str], combination: SeriesAggregation
) -> DataFrame:
    """Aggregate to one ``value`` per ``keys``, series group and step, dropping incomplete groups."""
    grouped = vector_df.groupBy(*keys, "series_key", "ts")
    aggregated_df = grouped.agg(
        *named(complete=combination.complete, value=combination.value)
    )
    return aggregated_df.filter("complete").drop("complete")


def vector_divide(vector_df: DataFrame, dividend: str, divisor: str) -> DataFrame:
    """Divide the series of one metric by those of another, matching on cluster, labels and timestamp."""
    ratio_agg = divided_by(divisor)
    operands_df = vector_df.filter(is_in("metric", [dividend, divisor]))
    return aggregate_groups(
        with_group_keys(operands_df, ratio_agg), ["cluster_name"], ratio_agg
    )


def aggregate_by_labels(vector_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute ``total`` and ``series_count``, grouped by cluster, metric, step and the given labels."""
    label_columns = named(**{name: label(name, "") for name in labels})
    grouped = vector_df.groupBy("cluster_name", "metric", *label_columns, "ts")
    return grouped.agg(*named(total="sum(value)", series_count="count(*)"))


def histogram_quantiles(
    rates_df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from bucket rates, with one row per histogram and step and one column per named quantile."""
    buckets_df = assign(rates_df, series_key=_HISTOGRAM_KEY, bound=BUCKET_BOUND).filter(
        "bound IS NOT NULL"
    )
    keys = ["cluster_name", "metric", "series_key", "ts"]
    histograms_df = buckets_df.groupBy(*keys).agg(*named(buckets=_BUCKETS))
    return histograms_df.select(
        *keys,
        *named(
            **{name: bucket_quantile("buckets", q) for name, q in quantiles.items()}
        ),
    )
