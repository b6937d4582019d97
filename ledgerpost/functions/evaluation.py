"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def compute_once(value: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines ordinary expressions into every filter, but does not inline generators.
    Select the result directly; it cannot be nested in another expression.
    """
    return F.explode(F.array(value))
