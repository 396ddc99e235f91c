"""Controlling where an expensive expression is evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expensive: Column) -> Column:
    """Evaluate an expensive expression (a JSON parse, a chain of regex checks) once per row.

    The optimizer moves filters below projections by substituting the projected
    expression into the predicate, so a filter on a parsed value would parse every row
    a second time. Producing the value through a one-element ``explode`` stops that:
    predicates on it run right after the single evaluation, still before any shuffle.
    Use it in a ``select`` that has no other generator.
    """
    return F.explode(F.array(expensive))
