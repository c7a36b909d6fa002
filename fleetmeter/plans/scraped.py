"""Metrics and usage tables computed directly from the raw samples of self-hosted clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmeter.functions.labels import LABEL_SET, series_key
from fleetmeter.functions.naming import (
    IS_ATTRIBUTED,
    IS_PLATFORM_METRIC,
    IS_POD_METRIC,
    POD_NODE,
    SELF_HOSTED_PLATFORMS,
    function_from_labels,
    normalize_function_name,
)
from fleetmeter.functions.numbers import NAN
from fleetmeter.functions.sql import assign, literal, is_in, case_when
from fleetmeter.operators.align import align_outer, filter_complete_rows
from fleetmeter.operators.grid import MINUTE_GRID, Grid, with_labels
from fleetmeter.operators.ordered import over
from fleetmeter.operators.range_functions import latest_samples
from fleetmeter.operators.selection import select_series
from fleetmeter.plans import recipes
from fleetmeter.plans.measures import compute_measures
from fleetmeter.plans.recipes import Recipe
from fleetmeter.plans.usage import (
    STEP_SCOPE,
    PLATFORM_FIELDS,
    SYSTEM_CATEGORY,
    build_rollups,
)
from fleetmeter.schemas import INFRASTRUCTURE
from fleetmeter.sources.clusters import filter_by_platform

_FUNCTION_STEP_KEYS = ("cluster_name", "raw_name", "ts")
_NODE_STEP_KEYS = ("cluster_name", "node", "ts")
SYSTEM_ROW_COLUMNS = (*_NODE_STEP_KEYS, "measurement_category", *INFRASTRUCTURE.fields)

_DISK_FIELDS = (
    "pods_iops_reads_sum",
    "pods_iops_writes_sum",
    "pods_fs_read_bytes",
    "pods_fs_read_mega_bytes",
    "pods_fs_write_bytes",
    "pods_fs_write_mega_bytes",
)


def function_metrics(
    samples: DataFrame,
    configs: DataFrame,
    selected_recipes: Sequence[Recipe],
    grid: Grid = MINUTE_GRID,
) -> DataFrame:
    """Return one row per cluster, raw name and step, with a column per recipe. Missing values are null."""
    measures = compute_measures(
        filter_by_platform(samples, configs, *SELF_HOSTED_PLATFORMS),
        selected_recipes,
        grid,
    )
    return align_outer(
        measures,
        _FUNCTION_STEP_KEYS,
        build_rollups(recipe.field for recipe in selected_recipes),
    )


def cluster_metrics(
    samples: DataFrame, selected_recipes: Sequence[Recipe], grid: Grid = MINUTE_GRID
) -> DataFrame:
    """Return one row per cluster and step, with a column per recipe. Each core, disk or interface is weighted equally."""
    return align_outer(
        compute_measures(samples, selected_recipes, grid),
        STEP_SCOPE,
        build_rollups(recipe.field for recipe in selected_recipes),
    )


def pod_disk_io(
    samples: DataFrame, configs: DataFrame, grid: Grid = MINUTE_GRID
) -> DataFrame:
    """Compute per-pod disk IOPS and throughput for each function. Fields its platform does not report are null."""
    disk_recipes = (*recipes.POD_DISK_OPERATIONS, *recipes.POD_DISK_BYTES)
    measures = compute_measures(
        filter_by_platform(samples, configs, *SELF_HOSTED_PLATFORMS), disk_recipes, grid
    )
    rows = filter_by_platform(
        align_outer(measures, _FUNCTION_STEP_KEYS, build_rollups(_DISK_FIELDS)),
        configs,
        *SELF_HOSTED_PLATFORMS,
    )
    platforms_by_field = {
        field: [
            name for name in SELF_HOSTED_PLATFORMS if field in PLATFORM_FIELDS[name]
        ]
        for field in _DISK_FIELDS
    }
    field_exprs = (
        f"IF({is_in('platform', names)}, {field}, NULL) AS {field}"
        for field, names in platforms_by_field.items()
    )
    return rows.selectExpr(*_FUNCTION_STEP_KEYS, *field_exprs)


def node_memory(samples: DataFrame, grid: Grid = MINUTE_GRID) -> DataFrame:
    """Return total memory per node and step, with the cluster's mean memory utilization in percent."""
    fields = [recipe.field for recipe in recipes.NODE_MEMORY]
    rows = align_outer(
        compute_measures(samples, recipes.NODE_MEMORY, grid),
        _NODE_STEP_KEYS,
        build_rollups(fields),
    )
    return _copy_cluster_fields_to_nodes(rows, fields).filter("node IS NOT NULL")


def node_cpu_cores(samples: DataFrame) -> DataFrame:
    """Return the latest reported CPU core count for each node."""
    latest = latest_samples(select_series(samples, recipes.NODE_CORES))
    return latest.selectExpr(
        "cluster_name",
        "series_key",
        f"{POD_NODE} AS node",
        "value AS machine_cpu_cores",
    )


def system_usage(measures: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build one infrastructure row per cluster, node and complete step from the ``SYSTEM_RECIPES`` measures.

    A step is complete if it has every field present anywhere in its scope. Missing values are not zero-filled.
    """
    fields = INFRASTRUCTURE.fields
    rows = _copy_cluster_fields_to_nodes(
        align_outer(measures, _NODE_STEP_KEYS, build_rollups(fields), valueless=NAN),
        fields,
    )
    complete_rows = filter_complete_rows(rows, fields, scope)
    return assign(complete_rows, measurement_category=literal(SYSTEM_CATEGORY)).select(
        *SYSTEM_ROW_COLUMNS
    )


def resolve_function_names(samples: DataFrame, configs: DataFrame) -> DataFrame:
    """Map each pod-level or platform series to its raw and normalized function name, dropping unattributed series."""
    function_samples = samples.filter(f"{IS_POD_METRIC} OR {IS_PLATFORM_METRIC}")
    series = function_samples.selectExpr(
        "cluster_name", "metric", f"{LABEL_SET} AS label_set"
    ).distinct()
    labeled = with_labels(
        filter_by_platform(
            series, configs, *SELF_HOSTED_PLATFORMS, spread_by=["metric", "label_set"]
        )
    )
    name_from_labels = case_when(
        "platform", {name: function_from_labels(name) for name in SELF_HOSTED_PLATFORMS}
    )
    normalized_name = case_when(
        "platform",
        {
            name: normalize_function_name("raw_name", name)
            for name in SELF_HOSTED_PLATFORMS
        },
    )
    attributed = assign(
        labeled,
        raw_name=f"IF({IS_POD_METRIC}, {recipes.POD_OWNER}, {name_from_labels})",
    ).filter(IS_ATTRIBUTED)
    key_expr = f"{series_key()} AS series_key"
    return attributed.selectExpr(
        "cluster_name",
        "metric",
        key_expr,
        "raw_name",
        f"{normalized_name} AS function_name",
    )


def _copy_cluster_fields_to_nodes(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Fill nulls in each step's node rows from the cluster-level row (``node`` is null).

    The cluster-level row is kept only if the step has no node rows.
    """
    step_window = over(STEP_SCOPE)
    fill_exprs = {
        field: f"coalesce({field}, max(IF(node IS NULL, {field}, NULL)) {step_window})"
        for field in fields
    }
    return (
        assign(rows, nodes=f"count(node) {step_window}", **fill_exprs)
        .filter("node IS NOT NULL OR nodes = 0")
        .drop("nodes")
    )
