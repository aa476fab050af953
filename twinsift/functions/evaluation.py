"""Helpers that make Spark evaluate an expensive expression exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnFunction = Callable[[Column], Column]


def evaluate_once(value: Column, func: ColumnFunction) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas, so a lambda that references
    a text's tokens would otherwise tokenize it again for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_optimizer_barrier(**columns: Column) -> Column:
    """The named columns, for a ``select``, behind a generator that yields exactly one row.

    The optimizer does not copy such expressions into later steps. A pushed-down filter would
    compute them a second time, and Spark cannot plan nested lambdas as arguments of a Python UDF.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
