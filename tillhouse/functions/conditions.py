"""Conditional expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true and false otherwise, never null."""
    conditions = list(conditions)
    return F.greatest(F.lit(False), *conditions) if conditions else F.lit(False)


def bin_label(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    default: str | None = None,
) -> Column:
    """Label a value by right-closed bins: `labels[i]` covers (`edges[i]`, `edges[i + 1]`].

    Null, NaN and values outside the edges get `default`.
    """
    if len(edges) != len(labels) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError(
            "bins need strictly ascending edges, and one more edge than labels"
        )
    label_expr = F.when(value <= edges[0], F.lit(default))
    for upper_edge, label in zip(edges[1:], labels):
        label_expr = label_expr.when(value <= upper_edge, label)
    return label_expr.otherwise(F.lit(default))
