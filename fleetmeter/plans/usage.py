"""Transform measures into rows of the functions table. Shared final stage for polls, backfills and streams."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.naming import (
    AWS,
    GCF,
    IS_ATTRIBUTED,
    OPENFAAS,
    OPENWHISK,
    normalize_function_name,
)
from fleetmeter.functions.numbers import BYTES_PER_MEBIBYTE
from fleetmeter.functions.sql import (
    assign,
    with_columns_evaluated_once,
    literal,
    deduplicate_names,
)
from fleetmeter.operators.align import (
    Rollup,
    align_outer,
    fill_gaps_with_zero,
    rollup_mean,
    rollup_sum,
)
from fleetmeter.operators.merge import deduplicate_by_order
from fleetmeter.plans.energy import align_with_energy

# Grouping keys used to determine whether a field was collected. Polled data uses ``sources.responses.POLL_KEYS``.
CLUSTER_SCOPE = ("cluster_name",)
STEP_SCOPE = ("cluster_name", "ts")

# The measurement_category of each platform's rows. Existing dashboards rely on the plural for AWS.
CATEGORIES = {
    OPENFAAS: "function_usage",
    OPENWHISK: "function_usage",
    AWS: "functions_usage",
    GCF: "function_usage",
}
SYSTEM_CATEGORY = "system_usage"

_POD_FIELDS = (
    "replicas",
    "pods_cpu_sum",
    "pods_cpu_requests",
    "pods_cpu_limits",
    "pods_mem_sum_bytes",
    "pods_file_descp_sum",
    "pods_iops_reads_sum",
    "pods_iops_writes_sum",
    "pods_network_transmit_bytes",
    "pods_network_receive_bytes",
)

# The fields populated by each platform.
PLATFORM_FIELDS = {
    OPENFAAS: (
        "success_invocations",
        "average_execution_time",
        "percentile_90_exec_time",
        "error_500_invocations",
        "error_502_invocations",
        *_POD_FIELDS,
        "pods_fs_write_mega_bytes",
        "pods_fs_read_bytes",
        "pods_power_usage_sum",
    ),
    OPENWHISK: (
        "success_invocations",
        "average_execution_time",
        "cold_starts",
        "init_time",
        "wait_time",
        "pod_mem_limits",
        *_POD_FIELDS,
        "pods_fs_write_bytes",
        "pods_fs_read_bytes",
        "pods_fs_read_mega_bytes",
    ),
    AWS: (
        "success_invocations",
        "replicas",
        "post_runtime_duration",
        "average_execution_time",
        "billed_duration",
        "pods_mem_sum_bytes",
        "pods_mem_limits",
    ),
    GCF: (
        "success_invocations",
        "average_execution_time",
        "pods_mem_limits",
        "pods_mem_sum_bytes",
        "replicas",
        "pods_network_transmit_bytes",
    ),
}

# All other fields default to the mean of the measure with the same name, even if that name ends in "_sum".
_ROLLUP_OVERRIDES = {
    "replicas": rollup_sum("replicas"),
    "pod_mem_limits": rollup_mean("pod_mem_limits").times(BYTES_PER_MEBIBYTE),
    "pods_fs_read_mega_bytes": rollup_mean("pods_fs_read_bytes").per(
        BYTES_PER_MEBIBYTE
    ),
    "pods_fs_write_mega_bytes": rollup_mean("pods_fs_write_bytes").per(
        BYTES_PER_MEBIBYTE
    ),
}


def build_rollups(fields: Iterable[str]) -> dict[str, Rollup]:
    """Map each field of a self-hosted platform to the rollup that aggregates its measures."""
    return {
        field: _ROLLUP_OVERRIDES.get(field) or rollup_mean(field) for field in fields
    }


def platform_columns(platform: str) -> list[str]:
    """Return the columns of the functions table that a platform populates."""
    region_columns = ["region"] if platform == GCF else []
    return [
        "cluster_name",
        "function_name",
        "ts",
        *region_columns,
        "measurement_category",
        *PLATFORM_FIELDS[platform],
    ]


def self_hosted_usage(
    measures: DataFrame, platform: str, scope: Sequence[str]
) -> DataFrame:
    """Build one usage row per scope, function and step for a self-hosted platform, filling gaps with zero."""
    return fill_and_finalize_usage(
        align_usage(measures, platform, scope), platform, scope
    )


def align_usage(measures: DataFrame, platform: str, scope: Sequence[str]) -> DataFrame:
    """Aggregate a platform's fields by scope, raw name and step, attributing node charge if the platform measures it."""
    rollups = build_rollups(
        field for field in PLATFORM_FIELDS[platform] if field != "pods_power_usage_sum"
    )
    if platform == OPENFAAS:
        return align_with_energy(measures, scope, rollups)
    return align_outer(
        measures, deduplicate_names(*scope, "raw_name", "ts"), rollups, valueless="0D"
    )


def fill_and_finalize_usage(
    aligned: DataFrame, platform: str, scope: Sequence[str]
) -> DataFrame:
    """Zero-fill gaps in the output of ``align_usage`` and normalize its function names.

    Unattributed series produce no rows, but still count when determining whether a field was collected.
    """
    rows = fill_gaps_with_zero(
        aligned,
        deduplicate_names(*scope, "raw_name", "ts"),
        PLATFORM_FIELDS[platform],
        scope,
    )
    return finalize_usage(drop_unattributed(rows), platform, scope)


def drop_unattributed(rows: DataFrame) -> DataFrame:
    """Drop rows that are not attributed to a function."""
    # Prevent predicate pushdown: the filter would reach only one of the aligned rows' two consumers, doubling the work.
    return (
        with_columns_evaluated_once(rows, attributed=IS_ATTRIBUTED)
        .filter("attributed")
        .drop("attributed")
    )


def finalize_usage(
    rows: DataFrame, platform: str, scope: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Replace ``raw_name`` with the normalized ``function_name`` and add the platform's measurement category.

    Rows are deduplicated by scope, function name and timestamp, keeping the entire row with the highest ``prefer``
    values. Ties are broken by the highest raw name.
    """
    rows = assign(rows, function_name=normalize_function_name("raw_name", platform))
    # OpenWhisk's raw names are already normalized, so they cannot collide.
    if platform != OPENWHISK:
        rows = deduplicate_by_order(
            rows,
            deduplicate_names(*scope, "function_name", "ts"),
            [*prefer, "raw_name"],
        )
    return assign(rows, measurement_category=literal(CATEGORIES[platform])).drop(
        "raw_name"
    )
