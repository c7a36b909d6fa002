"""Quantiles of cumulative histograms, represented as arrays of ``struct<bound, rate>``."""

from fleetmeter.functions.labels import label
from fleetmeter.functions.numbers import INFINITY, parse_number
from fleetmeter.functions.sql import bind

# Upper bound of a bucket series. Null if the "le" label is neither a finite number nor "+Inf".
BUCKET_BOUND = f"IF({label('le')} = '+Inf', {INFINITY}, {parse_number(label('le'))})"

# Rates are extrapolated, so floating-point error can leave a bucket that is exactly at the target rank just below it.
_RANK_TOLERANCE = 1e-9


def sort_and_merge_buckets(buckets: str) -> str:
    """Sort buckets by upper bound and sum the rates of equal bounds (such as ``1`` and ``1.0``)."""
    rate_sum = "aggregate(filter(given, b -> b.bound = bound), 0D, (total, b) -> total + b.rate)"
    merged = f"transform(array_distinct(given.bound), bound -> named_struct('bound', bound, 'rate', {rate_sum}))"
    return bind(
        "given",
        f"sort_array({buckets})",
        f"IF(array_distinct(given.bound) = given.bound, given, {merged})",
    )


def bucket_quantile(buckets: str, quantile: float) -> str:
    """Interpolate a quantile from sorted buckets.

    The result is null if there is no ``+Inf`` bucket, fewer than two buckets or no observations. Rates are forced to
    be monotonic by using the running maximum for both the total and the previous bucket's rate.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"a quantile must be above 0 and at most 1, got {quantile}")
    rank = f"({quantile}D * array_max(b.rate))"
    position = f"int(array_position(transform(b.rate, rate -> rate >= wanted * {1 - _RANK_TOLERANCE}D), true))"
    bucket = "element_at(b, place)"
    prev_bound = "coalesce(get(b, place - 2).bound, 0D)"
    prev_rate = "coalesce(array_max(slice(b.rate, 1, place - 1)), 0D)"
    fraction = (
        f"least(try_divide(wanted - {prev_rate}, {bucket}.rate - {prev_rate}), 1D)"
    )
    value = (
        f"CASE WHEN {bucket}.bound = {INFINITY} THEN {prev_bound} "
        f"WHEN place = 1 AND {bucket}.bound <= 0 THEN {bucket}.bound "
        f"ELSE {prev_bound} + ({bucket}.bound - {prev_bound}) * {fraction} END"
    )
    is_valid = (
        f"size(b) >= 2 AND array_max(b.bound) = {INFINITY} AND array_max(b.rate) > 0"
    )
    return bind(
        "b",
        buckets,
        f"IF({is_valid}, {bind('wanted', rank, bind('place', position, value))}, NULL)",
    )
