"""Conditions and CASE expressions built from small collections."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value for the first true condition, or ``default`` if none matches."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_column_values(
    column: str | Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a column's values in ``mapping``, falling back to ``default``."""
    lookup_column = col(column) if isinstance(column, str) else column
    return first_match(
        ((lookup_column == key, value) for key, value in mapping.items()), default
    )


def missing_column_reason(columns: Iterable[str]) -> Column:
    """Return ``missing_<column>`` for the first null column, or null if all are populated."""
    return first_match(
        (col(column).isNull(), f"missing_{column}") for column in columns
    )
