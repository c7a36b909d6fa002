"""Evaluate any number of recipes over raw samples in one scan and two shuffles (three with histogram buckets).

Samples are collected into blocks once and shared across recipes. Each block is then matched to its recipes,
evaluated with their range functions and aggregated with related series, so labels are read per block rather than
per sample. Streaming jobs buffer samples until a step is complete, then run the same stages.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import starmap

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import (
    all_of,
    any_of,
    assign,
    literal,
    is_in,
    case_when,
    deduplicate_names,
)
from fleetmeter.functions.times import micros_literal
from fleetmeter.operators import range_functions, vectors
from fleetmeter.operators.grid import (
    MINUTE_GRID,
    Grid,
    assign_blocks,
    collect_blocks,
    with_labels,
)
from fleetmeter.operators.joins import union_all
from fleetmeter.operators.range_functions import SAMPLE_COLUMNS, evaluate_blocks
from fleetmeter.plans.recipes import Recipe

_ENTITY_KEYS = ("cluster_name", "raw_name", "node")


def compute_measures(
    samples: DataFrame, recipes: Sequence[Recipe], grid: Grid = MINUTE_GRID
) -> DataFrame:
    """Evaluate the recipes, returning ``cluster_name``, ``raw_name``, ``node``, ``ts``, ``field`` and ``value``.

    For platform-dependent recipes, pass the samples through ``sources.clusters.filter_by_platform`` first.
    """
    return compute_block_measures(
        collect_blocks(select_recipe_samples(samples, recipes, grid)), recipes, grid
    )


def select_recipe_samples(
    samples: DataFrame, recipes: Sequence[Recipe], grid: Grid
) -> DataFrame:
    """Filter to samples in the scope of any recipe and assign them to blocks."""
    context_columns = [
        column for column in samples.columns if column in ("platform", "metered")
    ]
    in_span = grid.span.widened(before=max_lookback_seconds(recipes, grid)).holds("ts")
    filtered = samples.filter(
        all_of([recipe_metric_filter(recipes), in_span, _scope_filter(recipes)])
    )
    return assign_blocks(
        filtered.selectExpr(*SAMPLE_COLUMNS, *context_columns),
        grid,
        lookback_micros_expr(recipes, grid),
    )


def mark_wanted(
    samples: DataFrame, recipes: Sequence[Recipe], platforms: Sequence[str]
) -> DataFrame:
    """Add a ``wanted`` flag for samples that would be in scope for any recipe on any of the given platforms."""
    flagged = assign(samples, wanted="false", metered="true")
    for platform in platforms:
        with_platform = assign(flagged, platform=literal(platform))
        flagged = assign(
            with_platform,
            wanted=f"wanted OR ({recipe_metric_filter(recipes)} AND {_scope_filter(recipes)})",
        )
    return flagged.drop("platform", "metered")


def recipe_metric_filter(recipes: Sequence[Recipe]) -> str:
    """Build a SQL predicate matching any metric that the recipes read."""
    return is_in("metric", _group_by_metric(recipes))


def max_lookback_seconds(recipes: Sequence[Recipe], grid: Grid) -> float:
    """Return the longest lookback across the recipes, in seconds."""
    return max(recipe.function(grid).history for recipe in recipes)


def lookback_micros_expr(recipes: Sequence[Recipe], grid: Grid) -> str:
    """Build a SQL expression for the longest lookback for a sample's metric, in microseconds."""
    by_metric = _group_by_metric(recipes)
    return case_when(
        "metric",
        {
            metric: micros_literal(max_lookback_seconds(group, grid))
            for metric, group in by_metric.items()
        },
    )


def compute_block_measures(
    blocks: DataFrame, recipes: Sequence[Recipe], grid: Grid
) -> DataFrame:
    """Compute measures from blocks collected from the output of ``select_recipe_samples``."""
    by_name = {recipe.name: recipe for recipe in recipes}
    if len(by_name) != len(recipes):
        raise ValueError("recipes that run together need distinct names")

    def case_by_recipe(
        get_expr: Callable[[Recipe], str], names: Iterable[str] = by_name
    ) -> str:
        return case_when("recipe", {name: get_expr(by_name[name]) for name in names})

    def to_measures(names: Sequence[str], groups: DataFrame) -> DataFrame:
        field = case_by_recipe(lambda recipe: literal(recipe.field), names)
        return groups.selectExpr(*_ENTITY_KEYS, "ts", f"{field} AS field", "value")

    range_function = range_functions.dispatch_by(
        "recipe", {recipe.name: recipe.function(grid) for recipe in recipes}
    )
    aggregations = {recipe.name: recipe.combination for recipe in recipes}
    matched = with_labels(blocks).selectExpr(
        "*", f"explode({_matching_recipe_names(recipes)}) AS recipe"
    )
    keyed = assign(
        matched,
        raw_name=case_by_recipe(lambda r: r.raw_name),
        node=case_by_recipe(lambda r: r.node),
    )
    vector = evaluate_blocks(
        vectors.with_group_keys(keyed, vectors.chosen_by("recipe", aggregations)),
        grid,
        range_function,
    )
    return union_all(
        starmap(
            to_measures,
            vectors.aggregate_groups_by_name(
                vector, _ENTITY_KEYS, "recipe", aggregations
            ).items(),
        )
    )


def _group_by_metric(recipes: Sequence[Recipe]) -> dict[str, list[Recipe]]:
    by_metric = defaultdict(list)
    for recipe in recipes:
        for metric in recipe.metrics:
            by_metric[metric].append(recipe)
    return by_metric


def _scope_filter(recipes: Sequence[Recipe]) -> str:
    by_metric = _group_by_metric(recipes)
    return case_when(
        "metric",
        {
            m: any_of(deduplicate_names(*(all_of(r.scope) for r in group)))
            for m, group in by_metric.items()
        },
    )


def _matching_recipe_names(recipes: Sequence[Recipe]) -> str:
    def build_name_array(group: list[Recipe]) -> str:
        names = (
            f"IF({all_of([*r.scope, *r.matchers])}, {literal(r.name)}, NULL)"
            for r in group
        )
        return f"array({', '.join(names)})"

    return f"array_compact({case_when('metric', {m: build_name_array(group) for m, group in _group_by_metric(recipes).items()})})"
