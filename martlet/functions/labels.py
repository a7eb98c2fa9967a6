"""Rule-based labelling and lookup expressions."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, when


def first_matching_label(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first label in ``rules`` whose condition is true. Null conditions never match."""
    (label, condition), *rest = rules.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(rules: Mapping[Any, Column]) -> Column:
    """Return every label in ``rules`` whose condition is true, as an array in rule order."""
    return array_compact(array(*(when(cond, label) for label, cond in rules.items())))


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small mapping of literals or columns; null if it is not found."""
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items())
    )
