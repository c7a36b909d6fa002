"""Small helpers for composing SQL expressions."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(text: str) -> str:
    """Quote text as a SQL string literal. Braces are also escaped to prevent Spark's ``${name}`` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def deduplicate_names(*names: str) -> list[str]:
    """Remove duplicate names, preserving order."""
    return list(dict.fromkeys(names))


def is_in(text: str, values: Iterable[str]) -> str:
    """Build a predicate that is true if ``text`` equals one of the values."""
    in_list = ", ".join(map(literal, deduplicate_names(*values)))
    return f"{text} IN ({in_list})" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. The result is true if there are no conditions."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. The result is false if there are no conditions."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def case_when(text: str, results: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up the value of ``text`` in ``results``. The value must be one of its keys."""
    keys_by_result = defaultdict(list)
    for key, result in results.items():
        keys_by_result[result].append(key)
    if len(keys_by_result) == 1:
        return f"({next(iter(keys_by_result))})"
    branches = " ".join(
        f"WHEN {is_in(text, keys)} THEN {result}"
        for result, keys in keys_by_result.items()
    )
    return f"CASE {branches} END"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def assign(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return frame.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_columns_evaluated_once(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns via a generator, so Catalyst cannot inline them into later filters or push those filters below it."""
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return frame.selectExpr("*", f"inline(array(struct({fields})))")
