"""Build usage rows for each poll from landed responses.

The monitoring services have already evaluated each series, so only name resolution, rollup and field alignment
remain. Each poll is processed independently; polls overlap, and later polls revise earlier ones. Responses are
repartitioned by poll while their points are still in arrays, and exploded only in the stage that aggregates them.
All functions accept the output of ``sources.responses.union_responses``, parsed or unparsed.
``tasks`` is the shuffle partition count (see ``estimate_poll_partitions``) and defaults to the session setting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import label
from fleetmeter.functions.naming import (
    AWS,
    EXPORTER_NODE,
    GCF,
    OPENFAAS,
    OPENWHISK,
    PLATFORMS,
    POD_NODE,
    SELF_HOSTED_PLATFORMS,
    function_from_labels,
    function_from_pod,
)
from fleetmeter.functions.numbers import NAN
from fleetmeter.functions.sql import assign, literal, is_in
from fleetmeter.operators.align import Rollup, align_outer, filter_complete_rows, rollup
from fleetmeter.operators.joins import union_all
from fleetmeter.plans import aws, gcf
from fleetmeter.plans.energy import (
    ENERGY_FIELDS,
    FUNCTION_CPU,
    IS_ENERGY_INPUT,
    function_energy,
)
from fleetmeter.plans.recipes import NODE_POWER, ON_OPENFAAS, POD_DISK_OPERATIONS
from fleetmeter.plans.usage import SYSTEM_CATEGORY, build_rollups, self_hosted_usage
from fleetmeter.schemas import INFRASTRUCTURE
from fleetmeter.sources.cloud_monitoring import scan_gcf_series
from fleetmeter.sources.cloudwatch import extract_lambda_series
from fleetmeter.sources.clusters import filter_by_platform
from fleetmeter.sources.formats import USAGE_FORMATS
from fleetmeter.sources.prometheus import (
    NAMED_RANGE_BODY_FORMAT,
    RANGE_BODY_FORMAT,
    range_series,
    explode_series_points,
)
from fleetmeter.sources.responses import (
    POLL_KEYS,
    repartition_by_poll,
    filter_by_source,
    parse_deliveries,
)

PLATFORM_SOURCES = {
    OPENFAAS: ("range_payloads",),
    OPENWHISK: ("range_payloads",),
    AWS: ("lambda_metric_payloads", "lambda_log_payloads"),
    GCF: ("gcf_payloads",),
}

# Matches unioned responses that are only needed for the infrastructure table.
IS_INFRASTRUCTURE = f"(category <=> '{SYSTEM_CATEGORY}' AND NOT {IS_ENERGY_INPUT})"

_REQUIRES_POWER_METER = is_in(
    "field", [*ENERGY_FIELDS, *(recipe.field for recipe in POD_DISK_OPERATIONS)]
)
_IS_POWER_FIELD = is_in("field", (recipe.field for recipe in NODE_POWER))
_IS_POD_FIELD = (
    f"{is_in('field', ['replicas', FUNCTION_CPU])} OR startswith(field, 'pods_')"
)
_TOTAL_MEMORY = "total_avg_mem_per_node"


def function_rows(
    responses: DataFrame,
    configs: DataFrame,
    platforms: Sequence[str] = PLATFORMS,
    tasks: int | None = None,
) -> DataFrame:
    """Build one row per poll, function and timestamp, using the rules for each cluster's configured platform."""
    return union_all(
        _platform_usage(filter_by_platform(responses, configs, name), name, tasks)
        for name in platforms
    )


def system_rows(
    responses: DataFrame, configs: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Build one row per poll and timestamp, dropping incomplete rows.

    Fields are averaged, except total memory, which is taken from the node whose name sorts last.
    """
    system_responses = _select_system_responses(responses, configs).filter(
        f"{ON_OPENFAAS} OR NOT {_IS_POWER_FIELD}"
    )
    points = explode_series_points(
        assign(_range_series(system_responses, tasks), node=EXPORTER_NODE)
    )
    max_node_expr = rollup(_TOTAL_MEMORY, "max(struct(node, value))").aggregate
    rollups = {
        **build_rollups(INFRASTRUCTURE.fields),
        _TOTAL_MEMORY: Rollup(_TOTAL_MEMORY, f"({max_node_expr}).value"),
    }
    aligned = align_outer(
        points,
        [*POLL_KEYS, "ts"],
        rollups,
        valueless=NAN,
        node=f"({max_node_expr}).node",
    )
    return assign(
        filter_complete_rows(aligned, INFRASTRUCTURE.fields, POLL_KEYS),
        measurement_category=literal(SYSTEM_CATEGORY),
    )


def polled_function_energy(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Attribute charge to each function per poll and timestamp on OpenFaaS clusters that collect power metrics."""
    energy_responses = filter_by_platform(
        responses.filter(IS_ENERGY_INPUT), configs, OPENFAAS
    )
    return function_energy(
        _parse_function_points(energy_responses, OPENFAAS), POLL_KEYS
    )


def stack_system_series(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Return every infrastructure point with its ``node``, ``cpu`` and ``mode``.

    ``cpu`` and ``mode`` are set only for OpenFaaS clusters, and only if every series in the response has the label.
    """
    optional_labels = ("cpu", "mode")
    presence_checks = {
        f"all_have_{name}": f"{ON_OPENFAAS} AND forall({RANGE_BODY_FORMAT.column}, s -> s.labels['{name}'] IS NOT NULL)"
        for name in optional_labels
    }
    series = range_series(
        _select_system_responses(responses, configs), **presence_checks
    )
    label_exprs = {
        name: f"IF(all_have_{name}, {label(name)}, NULL)" for name in optional_labels
    }
    return explode_series_points(
        assign(series, node=EXPORTER_NODE, **label_exprs)
    ).select(
        "response_id",
        "series_pos",
        "point_pos",
        "cluster_name",
        "field",
        "node",
        *optional_labels,
        "ts",
        "value",
    )


def _platform_usage(
    responses: DataFrame, platform: str, tasks: int | None
) -> DataFrame:
    if platform == AWS:
        return aws.polled_usage(
            explode_series_points(
                extract_lambda_series(
                    _parse_polls(responses, PLATFORM_SOURCES[AWS], tasks)
                )
            )
        )
    if platform == GCF:
        return gcf.polled_usage(
            scan_gcf_series(_parse_polls(responses, PLATFORM_SOURCES[GCF], tasks))
        )
    return self_hosted_usage(
        _parse_function_points(responses, platform, tasks), platform, POLL_KEYS
    )


def _parse_polls(
    responses: DataFrame, sources: Sequence[str], tasks: int | None
) -> DataFrame:
    parsed = parse_deliveries(
        responses.filter(is_in("source", sources)), *map(USAGE_FORMATS.get, sources)
    )
    return repartition_by_poll(parsed, tasks)


def _range_series(responses: DataFrame, tasks: int | None) -> DataFrame:
    return range_series(
        _parse_polls(responses, [NAMED_RANGE_BODY_FORMAT.source], tasks),
        NAMED_RANGE_BODY_FORMAT,
    )


def _parse_function_points(
    responses: DataFrame, platform: str, tasks: int | None = None
) -> DataFrame:
    function_responses = responses.filter(f"NOT {IS_INFRASTRUCTURE}")
    if platform == OPENFAAS:
        function_responses = function_responses.filter(
            f"metered OR NOT {_REQUIRES_POWER_METER}"
        )
    series = _range_series(function_responses, tasks).selectExpr(
        *POLL_KEYS,
        "field",
        f"IF({_IS_POD_FIELD}, {function_from_pod(platform)}, {function_from_labels(platform)}) AS raw_name",
        f"IF({_IS_POD_FIELD}, {POD_NODE}, {EXPORTER_NODE}) AS node",
        "times",
        "numbers",
    )
    return explode_series_points(series)


def _select_system_responses(responses: DataFrame, configs: DataFrame) -> DataFrame:
    system_responses = filter_by_source(responses, "range_payloads").filter(
        f"category = '{SYSTEM_CATEGORY}'"
    )
    return filter_by_platform(system_responses, configs, *SELF_HOSTED_PLATFORMS)
